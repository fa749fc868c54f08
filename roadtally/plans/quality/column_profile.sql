-- uses: raw_cells, raw_columns
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (trim(value, ' ') IN ('', '-1', 'N/A')), 0)::BIGINT AS n_unrecorded,
       count(value) AS n_distinct,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM raw_columns
LEFT JOIN (SELECT table_name, column_name, value, count(*) AS n FROM raw_cells GROUP BY ALL)
    USING (table_name, column_name)
GROUP BY table_name, column_name
