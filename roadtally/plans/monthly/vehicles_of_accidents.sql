-- uses: counted_rows
SELECT * FROM vehicules SEMI JOIN counted_rows USING (num_acc)
