-- Every delivered file with its header names and the fault that rejects it whole, if any.
-- uses: delivered_lines, raw_columns
SELECT file_id, table_name, header,
       CASE WHEN known IS NULL THEN 'unknown_table'
            WHEN header_no IS NULL THEN 'no_header'
            WHEN header IS NULL OR list_unique(header) < len(header) OR NOT list_has_all(known, header)
            THEN 'bad_header' END AS fault
FROM livraisons
LEFT JOIN (
    SELECT file_id, line_no AS header_no, [lower(trim(name, ' ')) FOR name IN fields] AS header
    FROM delivered_lines
    WHERE is_header
) USING (file_id)
LEFT JOIN (SELECT table_name, list(column_name) AS known FROM raw_columns GROUP BY table_name) USING (table_name)
