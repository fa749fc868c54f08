-- The rows of the corrected accident table that the monthly figures count.
-- uses: apply_corrections, commune_codes
SELECT num_acc, printf('%02d', try_cast(mois AS INTEGER)) AS mois, com_insee, change_id
FROM apply_corrections corrected JOIN commune_codes USING (com)
WHERE regexp_full_match(corrected.mois, '\s*\+?[0-9]+\s*') AND try_cast(corrected.mois AS INTEGER) BETWEEN 1 AND 12
