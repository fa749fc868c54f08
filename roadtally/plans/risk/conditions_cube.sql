-- uses: whole_accidents
SELECT coalesce(lum, 'all') AS lum, coalesce(atm, 'all') AS atm,
       coalesce(surf, 'all') AS surf, coalesce(catr, 'all') AS catr,
       count(*) AS n_accidents, count(*) FILTER (serious) AS n_serious, sum(n_killed)::BIGINT AS n_killed,
       n_serious / n_accidents AS serious_share
FROM (SELECT coalesce(COLUMNS('^(lum|atm|surf|catr)$')::VARCHAR, 'unknown'), serious, n_killed FROM whole_accidents)
    AS labelled(lum, atm, catr, surf)
GROUP BY CUBE (lum, atm, surf, catr)
HAVING count(*) > 0
