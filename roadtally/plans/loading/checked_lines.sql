-- The data lines of the files that are not rejected whole, with the reason that rejects a line, if any.
-- uses: delivered_lines, delivered_files
SELECT file_id, line_no, table_name, line, header, fields,
       CASE WHEN fields IS NULL THEN 'bad_quote' WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason
FROM delivered_lines JOIN delivered_files USING (file_id, table_name)
WHERE fault IS NULL AND NOT is_header
