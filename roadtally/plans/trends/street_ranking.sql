-- uses: whole_accidents
SELECT com_insee,
       (row_number() OVER (PARTITION BY com_insee ORDER BY count(*) DESC, sum(n_killed) DESC, street))::INTEGER
           AS position,
       street, count(*) AS n_accidents, sum(n_killed)::BIGINT AS n_killed
FROM (
    SELECT com_insee, n_killed,
           -- nfc_normalize stops at a NUL character, so it gets the pieces between them.
           array_to_string([nfc_normalize(piece) FOR piece IN string_split(adr, chr(0))], chr(0)) AS composed,
           trim(regexp_replace(lower(composed), '[ \x{A0}\t\r\n]+', ' ', 'g'), ' ') AS spaced,
           regexp_replace(spaced, '^[0-9]+,? ', '') AS street
    FROM whole_accidents
)
WHERE com_insee IS NOT NULL AND street NOT IN ('', 'n/a', 'null')
GROUP BY com_insee, street
QUALIFY position <= 10
