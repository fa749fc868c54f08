-- Typed columns for every stored accident row, where change_id is null, and for every distinct change.
-- uses: commune_codes
WITH versions AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY num_acc
               ORDER BY jour DESC, mois DESC, an DESC, hrmn DESC, lum DESC, dep DESC, com DESC, agg DESC,
                        "int" DESC, atm DESC, col DESC, adr DESC, lat DESC, "long" DESC
           ) = 1 AS greatest
    FROM caract
    UNION ALL BY NAME
    SELECT DISTINCT * FROM rectifications
), parsed AS (
    SELECT num_acc, greatest, change_id, received_at, op, com, adr,
           try_cast(regexp_extract(COLUMNS('^(jour|mois|an|lum|agg|int|atm|col)$'), '^ *([0-9]{1,9}) *$', 1)
                    AS INTEGER),
           try_cast(replace(regexp_extract(COLUMNS('^(lat|long)$'), '^ *(-?[0-9]+([.,][0-9]+)?) *$', 1), ',', '.')
                    AS DOUBLE),
           try_cast(regexp_extract(hrmn, '^ *([0-9]{1,2}):([0-9]{2}) *$', 1) AS INTEGER) AS hours,
           try_cast(regexp_extract(hrmn, '^ *([0-9]{1,2}):([0-9]{2}) *$', 2) AS INTEGER) AS minutes
    FROM versions
)
SELECT num_acc, greatest, change_id, received_at, op, com_insee, departement,
       CASE WHEN an BETWEEN 2000 AND 2099 THEN try(make_date(an, mois, jour)) END AS acc_date,
       CASE WHEN hours < 24 AND minutes < 60 THEN to_timestamp(epoch(acc_date) + hours * 3600 + minutes * 60) END
           AS occurred_at,
       CASE WHEN placed THEN lat END AS lat,
       CASE WHEN placed THEN "long" END AS lon,
       lum, agg, "int" AS inter, atm, col, adr
FROM (SELECT *, abs(lat) <= 90 AND abs("long") <= 180 AND NOT (lat = 0 AND "long" = 0) AS placed FROM parsed)
LEFT JOIN commune_codes USING (com)
