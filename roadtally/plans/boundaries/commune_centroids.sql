-- uses: padded_features, shape_sides
WITH rings AS (
    SELECT fid,
           CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * abs(sum(k)) / 2 AS area,
           sum(k * (x0 + x1 + x2)) / nullif(3 * sum(k), 0) AS x,
           sum(k * (y0 + y1 + y2)) / nullif(3 * sum(k), 0) AS y
    FROM (SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS k FROM shape_sides)
    GROUP BY fid, polygon_no, ring_no
), surfaces AS (
    SELECT fid, sum(area) AS area_deg2, sum(area * y) / sum(area) AS lat, sum(area * x) / sum(area) AS lon
    FROM rings
    GROUP BY fid
    HAVING sum(area) > 1e-12 AND isfinite(sum(area))
)
SELECT fid, com_insee, area_deg2 IS NOT NULL AS usable, area_deg2, lat, lon
FROM padded_features LEFT JOIN surfaces USING (fid)
