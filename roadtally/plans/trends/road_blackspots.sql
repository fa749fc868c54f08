-- uses: whole_accidents
WITH marks AS (
    SELECT departement, catr, voie, num_acc, n_killed, min(pr::BIGINT * 1000 + pr1) AS metre
    FROM (
        SELECT num_acc, try_cast(regexp_extract(COLUMNS('^(catr|voie|pr|pr1)$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER)
        FROM lieux
    )
    JOIN (SELECT num_acc, departement, n_killed FROM whole_accidents) USING (num_acc)
    WHERE departement IS NOT NULL AND catr IN (1, 2, 3) AND voie IS NOT NULL AND pr IS NOT NULL AND pr1 IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT departement, catr, voie, metre AS start_m,
           count(*) OVER stretch AS n_accidents,
           (sum(n_killed) OVER stretch)::BIGINT AS n_killed,
           count(*) OVER (PARTITION BY departement, catr, voie) AS road_accidents
    FROM marks
    WINDOW stretch AS (PARTITION BY departement, catr, voie ORDER BY metre RANGE BETWEEN CURRENT ROW AND 999 FOLLOWING)
)
FROM stretches
QUALIFY row_number() OVER (PARTITION BY departement, catr, voie ORDER BY n_accidents DESC, start_m) = 1
