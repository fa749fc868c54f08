-- uses: clean_accidents
WITH daily AS (
    SELECT departement, acc_date, sum(n)::BIGINT AS n_accidents,
           first(atm ORDER BY n DESC, atm) FILTER (atm IS NOT NULL) AS top_atm
    FROM (SELECT departement, acc_date, atm, count(*) AS n FROM clean_accidents GROUP BY ALL)
    WHERE departement IS NOT NULL AND acc_date IS NOT NULL
    GROUP BY departement, acc_date
), judged AS (
    SELECT today.*,
           coalesce(sum(past.n_accidents), 0) AS total,
           28 * coalesce(sum(past.n_accidents * past.n_accidents), 0) - total * total AS spread
    FROM daily today
    LEFT JOIN daily past ON past.departement = today.departement AND today.acc_date - past.acc_date BETWEEN 1 AND 28
    WHERE today.n_accidents >= 3 AND today.acc_date >= (SELECT min(acc_date) + 28 FROM daily)
    GROUP BY today.departement, today.acc_date, today.n_accidents, today.top_atm
)
SELECT departement, acc_date, n_accidents, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd, top_atm
FROM judged
WHERE 28 * n_accidents > total AND (28 * n_accidents - total) * (28 * n_accidents - total) > 9 * spread
