-- uses: delivered_files, checked_lines
SELECT table_name, DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INTEGER AS received_on,
       count(DISTINCT file_id) AS n_files,
       count(fault) AS n_rejected_files,
       count(line_no) - count(reason) AS n_rows,
       count(reason) AS n_bad_lines
FROM livraisons JOIN delivered_files USING (file_id, table_name) LEFT JOIN checked_lines USING (file_id, table_name)
GROUP BY ALL
