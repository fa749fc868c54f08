-- uses: clean_accidents
WITH ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY year, departement ORDER BY n_accidents DESC))::INTEGER AS rank,
           n_accidents / sum(n_accidents) OVER (PARTITION BY year, departement) AS share
    FROM (
        SELECT year(acc_date)::INTEGER AS year, com_insee, departement, count(*) AS n_accidents
        FROM clean_accidents
        WHERE com_insee IS NOT NULL AND acc_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT *
FROM ranked LEFT JOIN (SELECT year + 1 AS year, com_insee, rank AS previous_rank FROM ranked) USING (year, com_insee)
WHERE rank <= 3
