-- uses: whole_accidents
WITH events AS (FROM whole_accidents WHERE occurred_at IS NOT NULL AND lat IS NOT NULL),
fatal AS (FROM events WHERE n_killed >= 1),
earlier AS (
    SELECT a.num_acc, b.num_acc AS other, b.occurred_at AS other_at, b.serious AS other_serious
    FROM fatal a JOIN events b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE epoch(a.occurred_at) - epoch(b.occurred_at) BETWEEN 1 AND 365 * 86400
      AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 200
)
SELECT num_acc, count(other) AS n_before, count(*) FILTER (other_serious) AS n_serious_before,
       first(other ORDER BY other_at DESC, other) AS last_num_acc
FROM fatal LEFT JOIN earlier USING (num_acc)
GROUP BY num_acc
