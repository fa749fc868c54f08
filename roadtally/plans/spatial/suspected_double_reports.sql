-- uses: clean_accidents
WITH events AS (SELECT *, epoch(occurred_at) / 60 AS minute FROM clean_accidents WHERE lat IS NOT NULL)
SELECT a.num_acc AS num_acc_a, b.num_acc AS num_acc_b, abs(a.minute - b.minute)::INTEGER AS minutes_apart,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS metres_apart
FROM events a JOIN events b ON b.minute BETWEEN a.minute - 10 AND a.minute + 10
WHERE metres_apart <= 100 AND least(a.num_acc, b.num_acc) <> b.num_acc
