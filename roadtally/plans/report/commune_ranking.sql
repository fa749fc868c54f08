-- uses: active_rows
SELECT mois, position, com_insee, nom_commune, nbr_accidents, nbr_vehicules, nb_hommes, nb_femmes, grav_moyenne
FROM active_rows
