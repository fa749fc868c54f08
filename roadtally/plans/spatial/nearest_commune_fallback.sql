-- uses: clean_accidents, commune_centroids
SELECT num_acc, fid, c.com_insee AS nearest_code,
       2 * 6371000 * asin(sqrt(sin(radians(c.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - a.lon) / 2) ** 2)) AS metres
FROM (FROM clean_accidents ANTI JOIN commune_centroids USING (com_insee) WHERE lat IS NOT NULL) a
LEFT JOIN commune_centroids c ON usable AND c.com_insee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY round(metres, 6), fid) = 1
