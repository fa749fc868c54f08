-- uses: delivered_files, checked_lines
SELECT file_id, line_no, table_name, reason, line FROM checked_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, table_name, fault, NULL FROM delivered_files WHERE fault IS NOT NULL
