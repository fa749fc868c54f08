-- uses: suspected_double_reports, whole_accidents
WITH RECURSIVE links AS (
    SELECT num_acc_a AS num_acc, num_acc_b AS other FROM suspected_double_reports
    UNION ALL
    SELECT num_acc_b, num_acc_a FROM suspected_double_reports
), reached AS (
    SELECT num_acc AS origin, num_acc FROM links
    UNION
    SELECT origin, other FROM reached JOIN links USING (num_acc)
)
SELECT num_acc, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY n_persons DESC, occurred_at, num_acc) = 1 AS keep
FROM (SELECT num_acc, min(origin) AS group_id FROM reached GROUP BY num_acc) JOIN whole_accidents USING (num_acc)
