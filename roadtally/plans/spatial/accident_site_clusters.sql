-- uses: whole_accidents
WITH RECURSIVE placed AS (
    SELECT *, [floor(lat * 1024)::BIGINT, floor(lon * 1024)::BIGINT] AS cell
    FROM whole_accidents
    WHERE lat IS NOT NULL
), dense AS (
    SELECT cell, min(num_acc) AS origin FROM placed GROUP BY cell HAVING count(*) >= 2
), links AS (
    SELECT cell, [cell[1] + step // 3 - 1, cell[2] + step % 3 - 1] AS other
    FROM (SELECT cell, unnest(range(9)) AS step FROM dense)
), reached AS (
    SELECT origin, cell FROM dense
    UNION
    SELECT reached.origin, other
    FROM reached JOIN links USING (cell) JOIN dense ON dense.cell = other AND reached.origin < dense.origin
)
SELECT cluster_id, count(DISTINCT cell) AS n_cells, count(*) AS n_accidents, sum(n_killed)::BIGINT AS n_killed,
       avg(lat) AS lat, avg(lon) AS lon
FROM placed JOIN (SELECT cell, min(origin) AS cluster_id FROM reached GROUP BY cell) USING (cell)
GROUP BY cluster_id
