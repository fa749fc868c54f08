-- uses: person_facts
SELECT year(acc_date)::INTEGER AS year,
       CASE catu WHEN 1 THEN 'driver' WHEN 2 THEN 'passenger' WHEN 3 THEN 'pedestrian' ELSE 'unknown' END AS road_user,
       CASE sexe WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS sex,
       CASE WHEN age >= 65 THEN '65+' WHEN age >= 45 THEN '45-64' WHEN age >= 25 THEN '25-44'
            WHEN age >= 18 THEN '18-24' WHEN age >= 0 THEN '0-17' ELSE 'unknown' END AS age_band,
       count(*) AS n_persons,
       count(*) FILTER (grav = 2) AS n_killed,
       count(*) FILTER (grav = 3) AS n_hospitalised,
       count(*) FILTER (grav = 4) AS n_slight,
       (n_killed + n_hospitalised) / nullif(count(*) FILTER (grav BETWEEN 1 AND 4), 0) AS serious_share
FROM person_facts
WHERE acc_date IS NOT NULL
GROUP BY 1, 2, 3, 4
