-- uses: counted_rows
SELECT DISTINCT mois, num_acc FROM counted_rows WHERE num_acc IS NOT NULL
