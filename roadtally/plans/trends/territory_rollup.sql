-- uses: whole_accidents
SELECT CASE WHEN com_insee IS NOT NULL THEN 'commune' WHEN departement IS NOT NULL THEN 'department' ELSE 'country' END
           AS level,
       coalesce(com_insee, departement, 'all') AS area,
       coalesce(month, year, 'all') AS period,
       count(*) AS n_accidents,
       sum(n_vehicles)::BIGINT AS n_vehicles,
       sum(n_persons)::BIGINT AS n_persons,
       sum(n_killed)::BIGINT AS n_killed,
       sum(n_hospitalised)::BIGINT AS n_hospitalised,
       count(DISTINCT com_insee) AS n_communes
FROM (SELECT *, strftime(acc_date, '%Y-%m') AS month, strftime(acc_date, '%Y') AS year FROM whole_accidents)
WHERE com_insee IS NOT NULL AND acc_date IS NOT NULL
GROUP BY GROUPING SETS (com_insee, departement, ()), GROUPING SETS (month, year, ())
HAVING count(*) > 0
