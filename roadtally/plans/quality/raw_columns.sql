-- The sixty columns of the four raw tables.
SELECT 'caract' AS table_name, lower(column_name) AS column_name FROM (DESCRIBE caract)
UNION ALL SELECT 'vehicules', lower(column_name) FROM (DESCRIBE vehicules)
UNION ALL SELECT 'usagers', lower(column_name) FROM (DESCRIBE usagers)
UNION ALL SELECT 'lieux', lower(column_name) FROM (DESCRIBE lieux)
