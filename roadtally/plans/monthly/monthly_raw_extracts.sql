-- uses: counted_rows
WITH children AS (
    SELECT 'vehicules' AS table_name, num_acc FROM vehicules
    UNION ALL SELECT 'usagers', num_acc FROM usagers
    UNION ALL SELECT 'lieux', num_acc FROM lieux
)
SELECT mois, table_name, count(*) AS n_rows, count(DISTINCT num_acc) AS n_accidents
FROM (
    SELECT mois, 'caract' AS table_name, num_acc FROM counted_rows
    UNION ALL
    SELECT mois, table_name, num_acc
    FROM children JOIN (SELECT DISTINCT mois, num_acc FROM counted_rows) USING (num_acc)
)
GROUP BY ALL
