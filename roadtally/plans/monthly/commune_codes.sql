-- Every raw commune code with the code that it is counted under.
SELECT com,
       coalesce(city, CASE WHEN left(code, 1) IN ('+', '-') THEN left(code, 1) || lpad(substr(code, 2), 4, '0')
                           ELSE lpad(code, 5, '0') END) AS com_insee,
       left(com_insee, CASE WHEN left(com_insee, 2) IN ('97', '98') THEN 3 ELSE 2 END) AS departement,
       city IS NOT NULL AS merged
FROM (
    SELECT com,
           left(com, 5) AS code,
           CASE WHEN code LIKE '75%' THEN '75056'
                WHEN code LIKE '69%' AND code <> '69000' THEN '69123'
                WHEN code LIKE '13%' AND code <> '13000' THEN '13055' END AS city
    FROM (SELECT com FROM caract UNION SELECT com FROM rectifications)
    WHERE com IS NOT NULL
)
