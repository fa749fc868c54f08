-- uses: commune_edges, commune_centroids, clean_accidents
WITH pieces AS (
    SELECT DISTINCT com_insee, geometry, area_deg2,
           left(com_insee, CASE WHEN left(com_insee, 2) IN ('97', '98') THEN 3 ELSE 2 END) AS departement
    FROM commune_centroids JOIN communes USING (fid)
    WHERE usable AND com_insee IS NOT NULL
), outlines AS (
    SELECT departement, count(*) AS edges, sum(length) AS length
    FROM (
        FROM commune_edges JOIN (SELECT DISTINCT com_insee, departement FROM pieces) USING (com_insee)
        QUALIFY count(*) OVER (PARTITION BY departement, a, b) = 1
    )
    GROUP BY departement
)
SELECT departement, n_communes, coalesce(edges, 0) AS n_edges, coalesce(length, 0) AS outline_deg, area_deg2,
       coalesce(accidents, 0) AS n_accidents, n_accidents / area_deg2 AS density
FROM (SELECT departement, count(DISTINCT com_insee) AS n_communes, sum(area_deg2) AS area_deg2 FROM pieces GROUP BY 1)
LEFT JOIN outlines USING (departement)
LEFT JOIN (SELECT departement, count(*) AS accidents FROM clean_accidents GROUP BY 1) USING (departement)
