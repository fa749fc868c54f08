WITH changes AS (
    SELECT DISTINCT *,
           CASE WHEN op = 'D' THEN 'withdrawn'
                ELSE to_json([jour, mois, an, hrmn, lum, dep, com, agg, "int", atm, col, adr, lat, "long"])::VARCHAR
           END AS state
    FROM rectifications
    WHERE num_acc IS NOT NULL AND op IN ('I', 'U', 'D')
), effective AS (
    FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY num_acc ORDER BY received_at, change_id)
)
SELECT num_acc, (row_number() OVER history)::INTEGER AS version, change_id, op = 'D' AS withdrawn,
       CASE WHEN op <> 'D' THEN com END AS com,
       CASE WHEN op <> 'D' THEN mois END AS mois,
       received_at AS valid_from,
       lead(received_at) OVER history AS valid_to
FROM effective
WINDOW history AS (PARTITION BY num_acc ORDER BY received_at, change_id)
