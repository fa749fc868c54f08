-- uses: mapped_counts, commune_neighbours, clean_accidents
WITH RECURSIVE high AS (
    SELECT year(acc_date)::INTEGER AS year, com_insee, count(*) AS n_accidents
    FROM clean_accidents SEMI JOIN mapped_counts USING (com_insee)
    WHERE acc_date IS NOT NULL
    GROUP BY 1, 2
    QUALIFY count(*) * (SELECT count(*) FROM mapped_counts) >= 2 * sum(count(*)) OVER (PARTITION BY year)
), reached AS (
    SELECT year, com_insee AS origin, com_insee FROM high
    UNION
    SELECT reached.year, origin, neighbour
    FROM reached
    JOIN commune_neighbours USING (com_insee)
    JOIN high ON high.year = reached.year AND high.com_insee = neighbour
)
SELECT year, com_insee, n_accidents, zone_id,
       count(*) OVER members AS zone_communes,
       (sum(n_accidents) OVER members)::BIGINT AS zone_accidents
FROM high JOIN (SELECT year, com_insee, min(origin) AS zone_id FROM reached GROUP BY ALL) USING (year, com_insee)
WINDOW members AS (PARTITION BY year, zone_id)
