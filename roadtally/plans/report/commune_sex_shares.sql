-- uses: monthly_commune_stats
SELECT mois, com_insee,
       nb_hommes / nullif(nb_hommes + nb_femmes, 0) * 100 AS pct_hommes,
       nb_femmes / nullif(nb_hommes + nb_femmes, 0) * 100 AS pct_femmes
FROM monthly_commune_stats
