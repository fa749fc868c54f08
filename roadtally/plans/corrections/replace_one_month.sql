-- uses: monthly_commune_stats, corrected_stats
SELECT * FROM monthly_commune_stats WHERE mois <> '03'
UNION ALL
SELECT * FROM corrected_stats WHERE mois = '03'
