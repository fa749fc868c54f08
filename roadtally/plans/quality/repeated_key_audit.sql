WITH keyed AS (
    SELECT 'caract' AS table_name, num_acc AS key_value, to_json(caract) AS fields FROM caract
    UNION ALL SELECT 'vehicules', id_vehicule, to_json(vehicules) FROM vehicules
    UNION ALL SELECT 'usagers', id_usager, to_json(usagers) FROM usagers
), repeated AS (
    SELECT table_name, key_value, count(*) AS n_rows, list(DISTINCT fields) AS versions
    FROM keyed
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT table_name, key_value, n_rows, len(versions) AS n_versions,
       coalesce(array_to_string(
           [lower(name) FOR name IN json_keys(versions[1])
            IF list_unique([[json_extract_string(version, name)] FOR version IN versions]) > 1],
           ','
       ), '') AS differing_columns
FROM repeated
