-- uses: commune_edges
SELECT own.com_insee, other.com_insee AS neighbour, count(*) AS n_edges, sum(own.length) AS border_deg
FROM commune_edges own JOIN commune_edges other USING (a, b)
WHERE own.com_insee <> other.com_insee
GROUP BY ALL
