-- Every non-empty delivered line with its unquoted fields, which are null if its quoting is broken.
WITH numbered AS (
    SELECT file_id, table_name, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(regexp_replace(contenu, '^\x{FEFF}', ''), '\r?\n') AS lines FROM livraisons)
)
SELECT *,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       CASE WHEN regexp_full_match(line || ';', '(("([^"]|"")*"|[^";][^;]*|);)*')
            THEN [CASE WHEN field LIKE '"%' THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(line || ';', '("([^"]|"")*"|[^";][^;]*|);', 1)]
       END AS fields
FROM numbered
WHERE line <> ''
