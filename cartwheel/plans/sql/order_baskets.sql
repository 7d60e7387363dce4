-- Each order's distinct English major categories, sorted, with shard and item count.
WITH numbered AS (
    SELECT row_number() OVER () AS oid, shard, items, item_count FROM enriched_orders
), held AS (
    SELECT DISTINCT i.oid, l.english AS category
    FROM (SELECT oid, unnest(items) AS it FROM numbered) i
    JOIN label_names l ON l.kind = 'category' AND l.label = i.it.major_category
)
SELECT n.shard, list_sort(list(h.category)) AS categories, n.item_count
FROM numbered n LEFT JOIN held h ON h.oid = n.oid
GROUP BY n.oid, n.shard, n.item_count
