-- uses: counted_rows
SELECT * FROM usagers SEMI JOIN counted_rows USING (num_acc)
