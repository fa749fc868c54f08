-- uses: active_rows, month_classes
SELECT mois, fid, com_insee, nbr_accidents, class_index, class_low, class_high
FROM active_rows JOIN month_classes USING (mois)
WHERE class_low <= nbr_accidents AND nbr_accidents < class_high
