-- uses: month_classes
SELECT mois, max(class_low) AS largest, list_prepend(1, list(class_high ORDER BY class_index)) AS breaks
FROM month_classes
GROUP BY mois
