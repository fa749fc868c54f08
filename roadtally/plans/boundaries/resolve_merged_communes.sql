-- uses: clean_accidents
WITH RECURSIVE counts AS (
    SELECT com_insee, count(*) AS n_accidents FROM clean_accidents WHERE com_insee IS NOT NULL GROUP BY com_insee
), successors AS (
    SELECT ancien_code AS code, first(nouveau_code ORDER BY date_effet DESC NULLS LAST, nouveau_code) AS successor
    FROM fusions
    WHERE nouveau_code IS NOT NULL
    GROUP BY ancien_code
), walks AS (
    SELECT com_insee, com_insee AS code, [com_insee] AS visited FROM counts
    UNION ALL
    SELECT com_insee, successor, list_append(visited, successor)
    FROM walks JOIN successors USING (code)
    WHERE NOT list_contains(visited, successor)
)
SELECT com_insee, code AS current_code, (len(visited) - 1)::INTEGER AS hops, code IS NULL AS loops, n_accidents,
       CASE WHEN code IS NOT NULL THEN sum(n_accidents) OVER (PARTITION BY code) END::BIGINT AS current_total
FROM counts LEFT JOIN (FROM walks ANTI JOIN successors USING (code)) USING (com_insee)
