-- uses: delivered_files, checked_lines
WITH ledger AS (
    SELECT file_id, table_name,
           first(file_id) OVER (PARTITION BY table_name, contenu ORDER BY received_at, file_id) AS original,
           CASE WHEN fault IS NOT NULL THEN 'rejected' WHEN original = file_id THEN 'loaded' ELSE 'duplicate' END
               AS status
    FROM livraisons JOIN delivered_files USING (file_id, table_name)
)
SELECT ledger.file_id, ledger.table_name, status,
       CASE WHEN status = 'duplicate' THEN original END AS duplicate_of,
       count(line_no) - count(reason) AS n_rows,
       count(reason) AS n_bad_lines
FROM ledger LEFT JOIN checked_lines ON checked_lines.file_id = ledger.file_id AND status = 'loaded'
GROUP BY ALL
