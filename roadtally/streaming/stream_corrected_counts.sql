-- uses: corrected_rows
SELECT mois, com_insee, count(*) AS nbr_accidents, count(change_id) AS n_corrected
FROM corrected_rows
WHERE num_acc IS NOT NULL
GROUP BY ALL
