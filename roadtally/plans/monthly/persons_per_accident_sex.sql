SELECT num_acc, sexe, count(*) AS n_persons FROM usagers WHERE num_acc IS NOT NULL GROUP BY num_acc, sexe
