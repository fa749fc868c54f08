-- The typed columns and the facts of every accident side by side.
-- uses: clean_accidents, accident_facts
SELECT * FROM clean_accidents JOIN (SELECT * EXCLUDE (com_insee, acc_date) FROM accident_facts) USING (num_acc)
