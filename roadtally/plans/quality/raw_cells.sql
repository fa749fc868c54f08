-- Every field of the four raw tables, with the accident number of its row.
SELECT 'caract' AS table_name, accident, lower(name) AS column_name, value
FROM (SELECT num_acc AS accident, * FROM caract) UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (accident)))
UNION ALL
SELECT 'vehicules', accident, lower(name), value
FROM (SELECT num_acc AS accident, * FROM vehicules) UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (accident)))
UNION ALL
SELECT 'usagers', accident, lower(name), value
FROM (SELECT num_acc AS accident, * FROM usagers) UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (accident)))
UNION ALL
SELECT 'lieux', accident, lower(name), value
FROM (SELECT num_acc AS accident, * FROM lieux) UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (accident)))
