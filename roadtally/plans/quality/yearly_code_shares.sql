-- uses: raw_cells, clean_accidents
WITH dated AS (
    SELECT table_name, column_name, year(acc_date)::INTEGER AS year, trim(value, ' ') AS found, count(*) AS n
    FROM raw_cells JOIN clean_accidents ON accident = num_acc
    WHERE acc_date IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT table_name, column_name, code, year, libelle,
           coalesce(sum(n) FILTER (found = code), 0)::BIGINT AS n_rows,
           n_rows / sum(n) AS share
    FROM nomenclature JOIN dated USING (table_name, column_name)
    GROUP BY table_name, column_name, code, year, libelle
)
SELECT *
FROM shares
LEFT JOIN (SELECT table_name, column_name, code, year + 1 AS year, share AS previous_share FROM shares)
    USING (table_name, column_name, code, year)
