-- The distinct edges of every commune with a usable shape, regardless of direction.
-- uses: commune_centroids, shape_sides
SELECT DISTINCT com_insee, least([x1, y1], [x2, y2]) AS a, greatest([x1, y1], [x2, y2]) AS b,
       sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) AS length
FROM shape_sides JOIN commune_centroids USING (fid)
WHERE usable AND com_insee IS NOT NULL AND (x1 <> x2 OR y1 <> y2)
