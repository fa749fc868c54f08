-- uses: counted_rows, commune_codes
WITH changes AS (
    SELECT num_acc, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_in,
           CASE WHEN op <> 'D' AND com IS NOT NULL AND regexp_full_match(mois, '\s*\+?[0-9]+\s*')
                     AND try_cast(mois AS INTEGER) BETWEEN 1 AND 12
                THEN printf('%02d', try_cast(mois AS INTEGER)) END AS counted_in
    FROM rectifications
    WHERE num_acc IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY num_acc, received_in ORDER BY received_at DESC, change_id DESC) = 1
), moves AS (
    SELECT num_acc, mois, received_in, sum(moved) AS moved
    FROM (
        SELECT num_acc, mois, NULL::DATE AS received_in, 1 AS moved FROM counted_rows WHERE num_acc IS NOT NULL
        UNION ALL
        SELECT num_acc, mois, first_change, -1
        FROM counted_rows JOIN (SELECT num_acc, min(received_in) AS first_change FROM changes GROUP BY ALL) USING (num_acc)
        UNION ALL
        SELECT num_acc, counted_in, received_in, 1 FROM changes
        UNION ALL
        SELECT num_acc, lag(counted_in) OVER (PARTITION BY num_acc ORDER BY received_in), received_in, -1 FROM changes
    )
    WHERE mois IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT mois, received_in, sum(greatest(moved, 0))::BIGINT AS n_added, sum(greatest(-moved, 0))::BIGINT AS n_removed
    FROM moves
    WHERE moved <> 0
    GROUP BY ALL
)
SELECT *,
       (sum(n_added - n_removed) OVER (PARTITION BY mois ORDER BY received_in NULLS FIRST))::BIGINT AS n_known,
       n_known / nullif(sum(n_added - n_removed) OVER (PARTITION BY mois), 0) AS share_of_latest
FROM totals
