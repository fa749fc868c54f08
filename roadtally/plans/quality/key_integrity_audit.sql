WITH keyed AS (SELECT num_acc FROM caract WHERE num_acc IS NOT NULL)
SELECT problem, num_acc, count(*) AS n_rows
FROM (
    SELECT 'orphan_vehicle' AS problem, num_acc FROM vehicules ANTI JOIN keyed USING (num_acc)
    UNION ALL SELECT 'orphan_person', num_acc FROM usagers ANTI JOIN keyed USING (num_acc)
    UNION ALL SELECT 'orphan_place', num_acc FROM lieux ANTI JOIN keyed USING (num_acc)
    UNION ALL SELECT 'no_key', num_acc FROM caract WHERE num_acc IS NULL
    UNION ALL SELECT 'no_vehicle', num_acc FROM keyed ANTI JOIN vehicules USING (num_acc)
    UNION ALL SELECT 'no_person', num_acc FROM keyed ANTI JOIN usagers USING (num_acc)
    UNION ALL SELECT 'no_place', num_acc FROM keyed ANTI JOIN lieux USING (num_acc)
    UNION ALL
    SELECT 'unknown_vehicle', num_acc
    FROM (FROM usagers SEMI JOIN keyed USING (num_acc)) ANTI JOIN vehicules USING (num_acc, id_vehicule)
)
GROUP BY ALL
