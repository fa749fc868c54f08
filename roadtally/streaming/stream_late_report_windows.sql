-- uses: typed_versions
SELECT departement, window_start, count(*) FILTER (days <= 30) AS n_in_time, count(*) FILTER (days > 30) AS n_overdue
FROM (
    SELECT departement,
           date_trunc('week', acc_date)::DATE - unnest([0, 7, 14, 21]) AS window_start,
           floor((epoch(received_at) - epoch(acc_date)) / 86400) AS days
    FROM typed_versions
    WHERE op = 'I' AND departement IS NOT NULL AND acc_date IS NOT NULL
)
GROUP BY ALL
