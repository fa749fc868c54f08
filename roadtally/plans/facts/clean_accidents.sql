-- uses: typed_versions
SELECT num_acc, com_insee, departement, acc_date, occurred_at, lat, lon, lum, agg, inter, atm, col, adr
FROM typed_versions
WHERE greatest AND num_acc IS NOT NULL
