SELECT num_acc, max(grav) AS grav_max FROM usagers WHERE num_acc IS NOT NULL GROUP BY num_acc
