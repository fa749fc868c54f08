-- uses: whole_accidents
WITH RECURSIVE singles AS (
    SELECT num_acc,
           unnest(['lum=' || lum, 'agg=' || agg, 'inter=' || inter, 'atm=' || atm, 'col=' || col,
                   'catr=' || catr, 'vma=' || vma, 'surf=' || surf]) AS item
    FROM whole_accidents
    UNION
    SELECT num_acc, 'catv=' || try_cast(regexp_extract(catv, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) FROM vehicules
), subsets AS (
    SELECT num_acc, serious, item AS items, item AS last, 1 AS n_items
    FROM singles JOIN whole_accidents USING (num_acc)
    WHERE item IS NOT NULL
    UNION ALL
    SELECT num_acc, serious, items || ',' || item, item, n_items + 1
    FROM subsets JOIN singles USING (num_acc)
    WHERE item > last AND n_items < 4
)
SELECT items, n_items, count(*) AS n_accidents, count(*) FILTER (serious) AS n_serious,
       n_serious / n_accidents AS confidence,
       confidence / (SELECT nullif(avg(serious::INTEGER), 0) FROM whole_accidents) AS lift
FROM subsets
GROUP BY items, n_items
HAVING count(*) * 50 >= (SELECT count(*) FROM whole_accidents)
