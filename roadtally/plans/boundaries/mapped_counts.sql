-- The accidents of every commune with a usable shape.
-- uses: commune_centroids, clean_accidents
SELECT com_insee, count(num_acc) AS n_accidents
FROM (SELECT DISTINCT com_insee FROM commune_centroids WHERE usable AND com_insee IS NOT NULL)
LEFT JOIN clean_accidents USING (com_insee)
GROUP BY com_insee
