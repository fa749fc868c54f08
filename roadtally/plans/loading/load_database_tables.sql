-- uses: raw_cells, raw_columns, missing_tokens
SELECT table_name,
       count(present) FILTER (column_name = 'num_acc') AS n_rows,
       count(DISTINCT stored) FILTER (column_name = 'num_acc') AS n_accidents,
       count(present) - count(stored) AS n_null_fields,
       coalesce(sum(length(stored)), 0)::BIGINT AS n_chars
FROM raw_columns
LEFT JOIN (
    SELECT *, true AS present, CASE WHEN value NOT IN (FROM missing_tokens) THEN value END AS stored FROM raw_cells
) USING (table_name, column_name)
GROUP BY table_name
