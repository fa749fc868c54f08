-- uses: person_facts
SELECT vma, vehicle_kind, n AS n_pedestrians, n_killed, p AS death_rate,
       CASE WHEN n_killed = 0 THEN 0 ELSE (middle - margin) / (1 + z * z / n) END AS rate_low,
       (middle + margin) / (1 + z * z / n) AS rate_high
FROM (
    SELECT *, 1.96::DOUBLE AS z, n_killed / n AS p,
           p + z * z / (2 * n) AS middle,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM (
        SELECT coalesce(vma, -1) AS vma,
               CASE WHEN catv IN (1, 2, 30, 31, 33, 50) THEN 'two_wheeler' WHEN catv IN (7, 10) THEN 'light'
                    WHEN catv IN (14, 17, 37, 38) THEN 'heavy' ELSE 'other' END AS vehicle_kind,
               count(*) AS n,
               count(*) FILTER (grav = 2) AS n_killed
        FROM person_facts
        WHERE catu = 3 AND grav BETWEEN 1 AND 4
        GROUP BY 1, 2
    )
)
