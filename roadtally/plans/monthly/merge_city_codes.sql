-- uses: commune_codes
SELECT com, com_insee, merged, count(*) AS n_rows
FROM caract JOIN commune_codes USING (com)
GROUP BY ALL
