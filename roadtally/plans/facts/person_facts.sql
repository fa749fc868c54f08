-- uses: whole_accidents, typed_persons, typed_vehicles
SELECT num_acc, id_usager, acc_date, catu, sexe,
       CASE WHEN year(acc_date) - an_nais BETWEEN 0 AND 110 THEN year(acc_date) - an_nais END::INTEGER AS age,
       secu1, grav,
       CASE WHEN grav IN (2, 3) THEN true WHEN grav IN (1, 4) THEN false END AS serious,
       catv, lum, agg, col, vma, n_vehicles
FROM typed_persons
JOIN whole_accidents USING (num_acc)
LEFT JOIN typed_vehicles USING (num_acc, id_vehicule)
