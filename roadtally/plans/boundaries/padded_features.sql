-- The boundary features with their codes padded to five characters.
SELECT fid,
       CASE WHEN length(code) >= 5 THEN code
            WHEN left(code, 1) IN ('+', '-') THEN left(code, 1) || lpad(substr(code, 2), 4, '0')
            ELSE lpad(code, 5, '0') END AS com_insee,
       nom AS nom_commune,
       geometry
FROM communes
