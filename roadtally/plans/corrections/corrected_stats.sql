-- The monthly statistics of the corrected accident table.
-- uses: corrected_rows, child_figures
SELECT mois, com_insee,
       count(num_acc) AS nbr_accidents,
       coalesce(sum(veh_count), 0)::BIGINT AS nbr_vehicules,
       coalesce(sum(men), 0)::BIGINT AS nb_hommes,
       coalesce(sum(women), 0)::BIGINT AS nb_femmes,
       round_even(avg(severity) * 100, 0) / 100 AS grav_moyenne
FROM corrected_rows LEFT JOIN child_figures USING (num_acc)
GROUP BY mois, com_insee
