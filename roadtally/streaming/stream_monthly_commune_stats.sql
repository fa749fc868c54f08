-- uses: monthly_commune_stats
SELECT * FROM monthly_commune_stats
