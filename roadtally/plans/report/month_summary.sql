-- uses: active_rows
SELECT mois,
       sum(nbr_accidents)::BIGINT AS total_accidents,
       sum(nbr_vehicules)::BIGINT AS total_vehicules,
       sum(nb_hommes)::BIGINT AS total_hommes,
       sum(nb_femmes)::BIGINT AS total_femmes,
       round_even(avg(round(grav_moyenne * 100)), 0) / 100 AS grav_moyenne
FROM active_rows
GROUP BY mois
