-- The greatest row of every identified person, with its codes as numbers.
SELECT num_acc, id_usager, id_vehicule,
       try_cast(regexp_extract(COLUMNS('^(catu|grav|sexe|an_nais|secu1)$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER)
FROM (
    FROM usagers
    WHERE id_usager IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY num_acc, id_usager
        ORDER BY id_vehicule DESC, num_veh DESC, place DESC, catu DESC, grav DESC, sexe DESC, an_nais DESC,
                 trajet DESC, secu1 DESC, secu2 DESC, secu3 DESC, locp DESC, actp DESC, etatp DESC
    ) = 1
)
