-- uses: commune_codes
SELECT DISTINCT num_acc, id_usager, com_insee,
       CASE trim(grav, ' ') WHEN '2' THEN 'killed' ELSE 'hospitalised' END AS outcome
FROM usagers JOIN (SELECT DISTINCT num_acc, com FROM caract) USING (num_acc) JOIN commune_codes USING (com)
WHERE id_usager IS NOT NULL AND trim(grav, ' ') IN ('2', '3')
