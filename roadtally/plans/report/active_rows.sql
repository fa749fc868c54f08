-- Each month's communes with an accident, once per boundary feature of their code.
-- uses: monthly_commune_stats, padded_features
SELECT stats.*, fid, nom_commune, max(nbr_accidents) OVER (PARTITION BY mois) AS largest,
       row_number() OVER (PARTITION BY mois ORDER BY nbr_accidents DESC, com_insee, fid) AS position
FROM monthly_commune_stats stats JOIN padded_features USING (com_insee)
WHERE nbr_accidents >= 1
