-- uses: clean_accidents, commune_centroids, shape_sides
WITH sides AS (
    FROM shape_sides SEMI JOIN (FROM commune_centroids WHERE usable AND com_insee IS NOT NULL) USING (fid)
), boxes AS (
    SELECT fid, polygon_no, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM sides
    GROUP BY ALL
), rings AS (
    SELECT num_acc, fid, polygon_no, ring_no,
           count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
               AS inside
    FROM clean_accidents
    JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north
    JOIN sides USING (fid, polygon_no)
    GROUP BY ALL
), hits AS (
    SELECT num_acc, min(fid) AS fid
    FROM (SELECT num_acc, fid FROM rings GROUP BY num_acc, fid, polygon_no HAVING bool_and(inside = (ring_no = 1)))
    GROUP BY num_acc
)
SELECT num_acc, com_insee, fid, located_code,
       CASE WHEN lat IS NULL THEN 'no_position'
            WHEN fid IS NULL THEN 'outside'
            WHEN com_insee = CASE WHEN code LIKE '75%' THEN '75056'
                                  WHEN code LIKE '69%' AND code <> '69000' THEN '69123'
                                  WHEN code LIKE '13%' AND code <> '13000' THEN '13055'
                                  ELSE code END THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM clean_accidents
LEFT JOIN hits USING (num_acc)
LEFT JOIN (SELECT fid, com_insee AS located_code, left(com_insee, 5) AS code FROM commune_centroids) USING (fid)
