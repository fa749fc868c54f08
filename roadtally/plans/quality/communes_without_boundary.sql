-- uses: counted_rows, padded_features
SELECT com_insee, count(DISTINCT mois)::INTEGER AS n_months, count(*) AS n_accidents,
       CASE WHEN com_insee IN (SELECT ancien_code FROM fusions) THEN 'retired'
            WHEN translate(com_insee, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN (
                SELECT translate(com_insee, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                FROM padded_features
            ) THEN 'letter_case'
            ELSE 'unknown' END AS cause
FROM counted_rows ANTI JOIN padded_features USING (com_insee)
WHERE num_acc IS NOT NULL
GROUP BY com_insee
