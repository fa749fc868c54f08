-- Vehicle rows, person rows by sex and the largest severity code for every accident number.
SELECT *
FROM (SELECT num_acc, count(*) AS veh_count FROM vehicules GROUP BY num_acc)
FULL JOIN (
    SELECT num_acc,
           count(*) FILTER (sexe = '1') AS men,
           count(*) FILTER (sexe = '2') AS women,
           count(*) AS persons,
           max(grav) AS grav_max,
           CASE WHEN isfinite(try_cast(trim(grav_max, ' ') AS DOUBLE))
                THEN try_cast(trim(grav_max, ' ') AS DOUBLE) END AS severity
    FROM usagers
    GROUP BY num_acc
) USING (num_acc)
