-- uses: commune_codes, padded_features
SELECT own.com_insee, nom_commune, counted.com_insee AS counted_as, count(*) AS n_accidents
FROM caract
JOIN commune_codes counted USING (com)
JOIN (SELECT com_insee, first(nom_commune ORDER BY fid) AS nom_commune FROM padded_features GROUP BY com_insee) own
    ON own.com_insee = lpad(left(com, 5), 5, '0')
WHERE merged AND own.com_insee <> counted.com_insee AND num_acc IS NOT NULL
  AND regexp_full_match(mois, '\s*\+?[0-9]+\s*') AND try_cast(mois AS INTEGER) BETWEEN 1 AND 12
GROUP BY ALL
