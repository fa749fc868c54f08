-- uses: monthly_commune_stats, corrected_stats
SELECT mois, com_insee,
       CASE WHEN gone.nbr_accidents IS NULL THEN 'insert'
            WHEN come.nbr_accidents IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       gone.nbr_accidents AS old_accidents,
       come.nbr_accidents, come.nbr_vehicules, come.nb_hommes, come.nb_femmes, come.grav_moyenne
FROM (FROM monthly_commune_stats EXCEPT FROM corrected_stats) gone
FULL JOIN (FROM corrected_stats EXCEPT FROM monthly_commune_stats) come USING (mois, com_insee)
