WITH latest AS (
    FROM rectifications
    WHERE num_acc IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY received_at DESC, change_id DESC) = 1
)
SELECT * FROM caract ANTI JOIN latest USING (num_acc)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, op) FROM latest WHERE op <> 'D'
