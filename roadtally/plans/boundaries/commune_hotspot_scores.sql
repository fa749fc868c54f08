-- uses: mapped_counts, commune_neighbours
WITH local AS (
    SELECT own.com_insee, own.n_accidents, count(neighbour) + 1 AS w,
           own.n_accidents + coalesce(sum(other.n_accidents), 0)::BIGINT AS local_accidents
    FROM mapped_counts own
    LEFT JOIN commune_neighbours USING (com_insee)
    LEFT JOIN mapped_counts other ON other.com_insee = neighbour
    GROUP BY own.com_insee, own.n_accidents
)
SELECT com_insee, n_accidents, (w - 1)::INTEGER AS n_neighbours, local_accidents,
       (local_accidents - w * m) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score,
       coalesce(z_score > 1.96, false) AS hot
FROM (SELECT *, count(*) OVER () AS n, avg(n_accidents) OVER () AS m, stddev_pop(n_accidents) OVER () AS s FROM local)
