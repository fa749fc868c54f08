-- uses: clean_accidents, typed_vehicles
WITH seated AS (
    SELECT num_acc, id_vehicule, catv,
           list_sort(coalesce(list(DISTINCT id_usager) FILTER (id_usager IS NOT NULL), [])) AS persons
    FROM typed_vehicles LEFT JOIN usagers USING (num_acc, id_vehicule)
    GROUP BY num_acc, id_vehicule, catv
), fleets AS (
    SELECT num_acc, list(struct_pack(id_vehicule, catv, persons) ORDER BY id_vehicule) AS vehicles
    FROM seated
    GROUP BY num_acc
), strays AS (
    SELECT num_acc, list_sort(list(DISTINCT id_usager)) AS unplaced
    FROM usagers ANTI JOIN (SELECT num_acc, unnest(persons) AS id_usager FROM seated) USING (num_acc, id_usager)
    WHERE id_usager IS NOT NULL
    GROUP BY num_acc
)
SELECT num_acc, com_insee, coalesce(vehicles, []) AS vehicles, coalesce(unplaced, []) AS unplaced
FROM clean_accidents LEFT JOIN fleets USING (num_acc) LEFT JOIN strays USING (num_acc)
