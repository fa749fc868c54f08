-- uses: typed_vehicles
WITH vehicles AS (
    SELECT num_acc, id_vehicule, coalesce(catv, -1) AS catv,
           count(DISTINCT id_usager) FILTER (
               regexp_full_match(catu, ' *0{0,8}[12] *') AND regexp_full_match(grav, ' *0{0,8}[23] *')
           ) AS hurt
    FROM (FROM typed_vehicles SEMI JOIN caract USING (num_acc)) LEFT JOIN usagers USING (num_acc, id_vehicule)
    GROUP BY ALL
)
SELECT own.catv AS own_catv, other.catv AS other_catv,
       count(*) AS n_pairs, count(DISTINCT num_acc) AS n_accidents, sum(own.hurt)::BIGINT AS n_serious
FROM vehicles own JOIN vehicles other USING (num_acc)
WHERE own.id_vehicule <> other.id_vehicule
GROUP BY ALL
