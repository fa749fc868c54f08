-- uses: accident_facts
WITH counts AS (
    SELECT com_insee, date_trunc('month', acc_date)::DATE AS month_start, count(*) AS n_accidents,
           sum(n_killed + n_hospitalised + n_slight)::BIGINT AS n_casualties
    FROM accident_facts
    WHERE com_insee IS NOT NULL AND acc_date IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT CASE WHEN length(code) >= 5 THEN code
                WHEN left(code, 1) IN ('+', '-') THEN left(code, 1) || lpad(substr(code, 2), 4, '0')
                ELSE lpad(code, 5, '0') END AS padded,
           left(padded, 5) AS cut,
           CASE WHEN cut LIKE '75%' THEN '75056'
                WHEN cut LIKE '69%' AND cut <> '69000' THEN '69123'
                WHEN cut LIKE '13%' AND cut <> '13000' THEN '13055' ELSE cut END AS com_insee,
           annee, habitants
    FROM populations
    WHERE code IS NOT NULL AND annee IS NOT NULL AND habitants >= 0
), inhabitants AS (
    SELECT com_insee, month_start, sum(habitants)::BIGINT AS habitants
    FROM (
        FROM counts JOIN figures USING (com_insee)
        WHERE annee <= year(month_start)
        QUALIFY row_number() OVER (PARTITION BY month_start, padded ORDER BY annee DESC, habitants DESC) = 1
    )
    GROUP BY ALL
)
SELECT *,
       n_accidents * 100000 / nullif(habitants, 0) AS accidents_per_100k,
       n_casualties * 100000 / nullif(habitants, 0) AS casualties_per_100k
FROM counts LEFT JOIN inhabitants USING (com_insee, month_start)
