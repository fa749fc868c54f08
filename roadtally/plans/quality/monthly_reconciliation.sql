-- uses: commune_codes, padded_features
SELECT month_label AS mois, fate, count(*) AS n_rows,
       sum(CASE WHEN fate IN ('multiplied', 'reported') THEN n_features ELSE 0 END)::BIGINT AS n_counted
FROM (
    SELECT CASE WHEN regexp_full_match(mois, '\s*\+?[0-9]+\s*') AND try_cast(mois AS INTEGER) BETWEEN 1 AND 12
                THEN printf('%02d', try_cast(mois AS INTEGER)) END AS month_label,
           n_features,
           CASE WHEN month_label IS NULL THEN 'bad_month'
                WHEN com IS NULL THEN 'no_commune'
                WHEN num_acc IS NULL THEN 'no_key'
                WHEN n_features IS NULL THEN 'no_boundary'
                WHEN n_features > 1 THEN 'multiplied'
                ELSE 'reported' END AS fate
    FROM caract
    LEFT JOIN commune_codes USING (com)
    LEFT JOIN (SELECT com_insee, count(*) AS n_features FROM padded_features GROUP BY com_insee) USING (com_insee)
)
GROUP BY month_label, fate
