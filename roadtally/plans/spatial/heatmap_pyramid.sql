-- uses: whole_accidents
SELECT zoom,
       floor(2 ** zoom * (lon + 180) / 360)::INTEGER AS tile_x,
       floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INTEGER AS tile_y,
       count(*) AS n_accidents,
       sum(n_killed)::BIGINT AS n_killed
FROM (SELECT *, unnest(range(6, 17))::INTEGER AS zoom FROM whole_accidents WHERE abs(lat) <= 85 AND lon < 180)
GROUP BY ALL
