-- uses: whole_accidents
WITH timed AS (
    SELECT num_acc, departement, serious, isodow(acc_date) AS weekday, epoch(occurred_at)::BIGINT // 3600 % 24 AS hour
    FROM whole_accidents
    WHERE departement IS NOT NULL AND occurred_at IS NOT NULL
), slots AS (
    SELECT departement, weekday, hour, count(num_acc) AS n_accidents, count(*) FILTER (serious) AS n_serious
    FROM (
        SELECT *, unnest(range(24))::INTEGER AS hour
        FROM (SELECT DISTINCT departement, unnest(range(1, 8))::INTEGER AS weekday FROM timed)
    )
    LEFT JOIN timed USING (departement, weekday, hour)
    GROUP BY ALL
)
SELECT *,
       n_accidents / sum(n_accidents) OVER (PARTITION BY departement) AS share,
       share / nullif(sum(n_accidents) OVER (PARTITION BY weekday, hour) / sum(n_accidents) OVER (), 0) AS vs_country
FROM slots
