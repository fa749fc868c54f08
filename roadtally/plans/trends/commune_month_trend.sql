-- uses: clean_accidents
WITH dated AS (
    SELECT num_acc, com_insee, date_trunc('month', acc_date)::DATE AS month_start
    FROM clean_accidents
    WHERE com_insee IS NOT NULL AND acc_date IS NOT NULL
), calendar AS (
    SELECT com_insee,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated))::DATE
               AS month_start
    FROM (SELECT DISTINCT com_insee FROM dated)
), series AS (
    SELECT com_insee, month_start, count(num_acc) AS n
    FROM calendar LEFT JOIN dated USING (com_insee, month_start)
    GROUP BY ALL
)
SELECT com_insee, month_start, n AS n_accidents,
       n - lag(n) OVER months AS month_change,
       n - lag(n, 12) OVER months AS year_change,
       CASE WHEN count(*) OVER months >= 12 THEN sum(n) OVER (months ROWS 11 PRECEDING) END::BIGINT AS last_12_months,
       (sum(n) OVER (PARTITION BY com_insee, year(month_start) ORDER BY month_start))::BIGINT AS year_to_date
FROM series
WINDOW months AS (PARTITION BY com_insee ORDER BY month_start)
