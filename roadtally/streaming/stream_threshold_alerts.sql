-- uses: typed_versions
SELECT com_insee, date_trunc('month', acc_date)::DATE AS month_start, threshold
FROM (SELECT *, unnest([2, 10, 100, 1000, 10000]) AS threshold FROM typed_versions WHERE change_id IS NULL)
WHERE com_insee IS NOT NULL AND acc_date IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT num_acc) >= threshold
