-- One row per ring of every feature whose coordinates are valid JSON, nested as its type demands.
WITH parsed AS (
    SELECT fid,
           CASE geometry.type
               WHEN 'Polygon' THEN [try_cast(try_cast(geometry.coordinates AS JSON) AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(try_cast(geometry.coordinates AS JSON) AS DOUBLE[][][][])
           END AS shape
    FROM communes
    WHERE NOT regexp_matches(geometry.coordinates, '["A-DF-Zft]|[\[,]\s*\]')
), polygons AS (
    SELECT fid, generate_subscripts(shape, 1) AS polygon_no, unnest(shape) AS rings FROM parsed
), rings AS (
    SELECT fid, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons
)
SELECT *, len(ring) >= 4 AND ring[1][1:2] = ring[-1][1:2] AS closed
FROM rings
WHERE fid NOT IN (
    SELECT fid FROM polygons WHERE rings IS NULL
    UNION SELECT fid FROM rings WHERE ring IS NULL
    UNION SELECT fid FROM (SELECT fid, unnest(ring) AS point FROM rings) WHERE point[1] IS NULL OR point[2] IS NULL
)
