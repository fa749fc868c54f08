SELECT num_acc, count(*) AS veh_count FROM vehicules WHERE num_acc IS NOT NULL GROUP BY num_acc
