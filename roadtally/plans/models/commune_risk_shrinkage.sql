-- uses: accident_facts
WITH shares AS (
    SELECT com_insee, count(*) AS n, avg(serious::INTEGER) AS r,
           sum(sum(serious::INTEGER)) OVER () / sum(count(*)) OVER () AS p
    FROM accident_facts
    WHERE com_insee IS NOT NULL
    GROUP BY com_insee
)
SELECT com_insee, n AS n_accidents, r AS raw_share,
       CASE WHEN v > 0 THEN v / (v + p * (1 - p) / n) ELSE 0 END AS own_weight,
       p + own_weight * (r - p) AS shrunk_share
FROM (SELECT *, (sum(n * (r - p) ** 2) OVER () - count(*) OVER () * p * (1 - p)) / sum(n) OVER () AS v FROM shares)
