-- uses: active_rows, commune_centroids
SELECT mois, fid, com_insee, lat, lon, 3 + sqrt(nbr_accidents) AS radius,
       concat(
           coalesce(nom_commune, 'N/A'),
           '<br>🟥 Accidents : ', nbr_accidents,
           '<br>🚗 Véhicules : ', nbr_vehicules,
           '<br>💀 Gravité moyenne : ', coalesce(printf('%.2f', grav_moyenne), 'N/A'),
           '<br>👨 Hommes : ', nb_hommes,
           ' (', coalesce(printf('%.1f%%', nb_hommes / nullif(nb_hommes + nb_femmes, 0) * 100), 'N/A'), ')',
           '<br>👩 Femmes : ', nb_femmes,
           ' (', coalesce(printf('%.1f%%', nb_femmes / nullif(nb_hommes + nb_femmes, 0) * 100), 'N/A'), ')'
       ) AS label
FROM active_rows JOIN commune_centroids USING (fid, com_insee)
WHERE usable
