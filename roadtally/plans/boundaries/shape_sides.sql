-- Every side of every ring, with the first point of its ring.
-- uses: shape_rings
SELECT fid, polygon_no, ring_no, origin[1] AS x0, origin[2] AS y0, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT fid, polygon_no, ring_no, ring[1] AS origin, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM shape_rings
    WHERE fid NOT IN (SELECT fid FROM shape_rings WHERE NOT closed)
)
