-- uses: clean_accidents
SELECT com_insee, count(*) AS n_gaps, median(gap) AS median_minutes, max(gap)::BIGINT AS longest_minutes,
       first(occurred_at ORDER BY gap DESC, occurred_at) AS longest_from
FROM (
    SELECT com_insee, occurred_at,
           (epoch(lead(occurred_at) OVER (PARTITION BY com_insee ORDER BY occurred_at)) - epoch(occurred_at)) / 60
               AS gap
    FROM clean_accidents
    WHERE com_insee IS NOT NULL AND occurred_at IS NOT NULL
)
WHERE gap IS NOT NULL
GROUP BY com_insee
