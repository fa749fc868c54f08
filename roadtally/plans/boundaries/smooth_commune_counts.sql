-- uses: mapped_counts, commune_neighbours
WITH RECURSIVE steps AS (
    SELECT 0 AS step, com_insee, n_accidents::DOUBLE AS value FROM mapped_counts
    UNION ALL
    SELECT step + 1, own.com_insee, own.n_accidents / 2 + avg(value) / 2
    FROM mapped_counts own
    JOIN commune_neighbours USING (com_insee)
    JOIN steps ON steps.com_insee = neighbour
    WHERE step < 10
    GROUP BY step, own.com_insee, own.n_accidents
)
SELECT com_insee, n_accidents, coalesce(value, n_accidents) AS smoothed
FROM mapped_counts LEFT JOIN (FROM steps WHERE step = 10) USING (com_insee)
