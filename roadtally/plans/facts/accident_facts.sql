-- uses: clean_accidents, typed_persons, typed_vehicles
WITH roads AS (
    SELECT num_acc, catr, CASE WHEN vma BETWEEN 10 AND 130 THEN vma END AS vma, surf
    FROM (
        SELECT num_acc, try_cast(regexp_extract(COLUMNS('^(catr|vma|surf)$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER)
        FROM lieux
    )
)
SELECT num_acc, com_insee, acc_date,
       coalesce(vehicles, 0) AS n_vehicles,
       count(id_usager) AS n_persons,
       count(*) FILTER (grav = 2) AS n_killed,
       count(*) FILTER (grav = 3) AS n_hospitalised,
       count(*) FILTER (grav = 4) AS n_slight,
       count(*) FILTER (grav IN (2, 3)) > 0 AS serious,
       catr, vma, surf
FROM clean_accidents
LEFT JOIN (SELECT num_acc, count(*) AS vehicles FROM typed_vehicles GROUP BY num_acc) USING (num_acc)
LEFT JOIN (FROM roads QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY catr, vma DESC, surf) = 1)
    USING (num_acc)
LEFT JOIN typed_persons USING (num_acc)
GROUP BY ALL
