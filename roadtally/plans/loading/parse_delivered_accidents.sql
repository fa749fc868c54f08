-- uses: checked_lines, missing_tokens
SELECT file_id, line_no,
       v['num_acc'] AS num_acc, v['jour'] AS jour, v['mois'] AS mois, v['an'] AS an, v['hrmn'] AS hrmn,
       v['lum'] AS lum, v['dep'] AS dep, v['com'] AS com, v['agg'] AS agg, v['int'] AS "int",
       v['atm'] AS atm, v['col'] AS col, v['adr'] AS adr, v['lat'] AS lat, v['long'] AS "long"
FROM (
    SELECT file_id, line_no,
           map(list(name), list(CASE WHEN value NOT IN (FROM missing_tokens) THEN value END)) AS v
    FROM (
        SELECT file_id, line_no, unnest(header) AS name, unnest(fields) AS value
        FROM checked_lines
        WHERE table_name = 'caract' AND reason IS NULL
    )
    GROUP BY file_id, line_no
)
