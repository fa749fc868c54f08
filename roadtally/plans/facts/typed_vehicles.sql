-- Every identified vehicle with its smallest category.
SELECT num_acc, id_vehicule, min(try_cast(regexp_extract(catv, '^ *([0-9]{1,9}) *$', 1) AS INTEGER)) AS catv
FROM vehicules
WHERE id_vehicule IS NOT NULL
GROUP BY num_acc, id_vehicule
