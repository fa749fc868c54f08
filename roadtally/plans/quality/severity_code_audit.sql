-- uses: counted_rows
SELECT mois, grav_max,
       CASE WHEN 2 IN codes THEN 'killed' WHEN 3 IN codes THEN 'hospitalised' WHEN 4 IN codes THEN 'slightly_hurt'
            WHEN 1 IN codes THEN 'unhurt' ELSE 'unknown' END AS worst_outcome,
       count(*) AS n_accidents
FROM counted_rows
LEFT JOIN (
    SELECT num_acc, max(grav) AS grav_max,
           list(DISTINCT try_cast(regexp_extract(grav, '^ *([0-9]{1,9}) *$', 1) AS INTEGER)) AS codes
    FROM usagers
    GROUP BY num_acc
) USING (num_acc)
WHERE num_acc IS NOT NULL
GROUP BY ALL
