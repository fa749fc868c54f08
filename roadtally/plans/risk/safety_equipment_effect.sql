-- uses: person_facts
SELECT catv, sum(a + b)::BIGINT AS n_protected, sum(c + d)::BIGINT AS n_unprotected,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (
    SELECT catv, count(*) AS n,
           count(*) FILTER (secu1 > 0 AND serious) AS a, count(*) FILTER (secu1 > 0 AND NOT serious) AS b,
           count(*) FILTER (secu1 = 0 AND serious) AS c, count(*) FILTER (secu1 = 0 AND NOT serious) AS d
    FROM person_facts
    WHERE catu IN (1, 2) AND catv IS NOT NULL AND serious IS NOT NULL AND secu1 BETWEEN 0 AND 3
    GROUP BY catv, agg, age // 20
)
GROUP BY catv
