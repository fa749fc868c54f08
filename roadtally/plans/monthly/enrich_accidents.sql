-- uses: counted_rows, child_figures
SELECT num_acc, mois, com_insee,
       coalesce(veh_count, 0) AS veh_count,
       coalesce(men, 0) AS nb_hommes,
       coalesce(women, 0) AS nb_femmes,
       coalesce(persons - men - women, 0) AS nb_autres,
       grav_max
FROM counted_rows LEFT JOIN child_figures USING (num_acc)
