-- uses: raw_cells
SELECT table_name, column_name, code AS bad_value, count(*) AS n_rows, min(accident) AS first_num_acc
FROM (
    SELECT *, trim(value, ' ') AS code
    FROM raw_cells SEMI JOIN nomenclature USING (table_name, column_name)
    WHERE value IS NOT NULL
) ANTI JOIN nomenclature USING (table_name, column_name, code)
GROUP BY ALL
