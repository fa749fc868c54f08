-- The colour classes of each month.
-- uses: active_rows
SELECT mois, i::INTEGER AS class_index,
       CASE WHEN largest <= 10 THEN i + 1 ELSE 1 + i * (largest - 1) // 5 END AS class_low,
       lead(class_low, 1, largest + 1) OVER (PARTITION BY mois ORDER BY i) AS class_high
FROM (
    SELECT mois, largest, unnest(range(CASE WHEN largest <= 10 THEN largest ELSE 6 END)) AS i
    FROM (SELECT DISTINCT mois, largest FROM active_rows)
)
