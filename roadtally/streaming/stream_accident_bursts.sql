-- uses: typed_versions
WITH events AS (
    SELECT DISTINCT num_acc, com_insee, occurred_at
    FROM typed_versions
    WHERE change_id IS NULL AND num_acc IS NOT NULL AND com_insee IS NOT NULL AND occurred_at IS NOT NULL
), gaps AS (
    SELECT *, epoch(occurred_at) - epoch(lag(occurred_at) OVER (PARTITION BY com_insee ORDER BY occurred_at)) AS gap
    FROM events
)
SELECT com_insee, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS n_events
FROM (SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY com_insee ORDER BY occurred_at) AS burst FROM gaps)
GROUP BY com_insee, burst
HAVING count(*) >= 3
