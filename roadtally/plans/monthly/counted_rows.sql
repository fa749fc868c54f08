-- The accident rows that the monthly figures count.
-- uses: commune_codes
SELECT num_acc, printf('%02d', try_cast(mois AS INTEGER)) AS mois, com_insee
FROM caract JOIN commune_codes USING (com)
WHERE regexp_full_match(caract.mois, '\s*\+?[0-9]+\s*') AND try_cast(caract.mois AS INTEGER) BETWEEN 1 AND 12
