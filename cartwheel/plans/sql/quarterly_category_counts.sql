-- Items per quarter of the year (years pooled) and English category, all 32 cells.
WITH items AS (
    SELECT o.shard, o.payment_method, o.payment_status, o.purchase_date, unnest(o.items) AS it FROM enriched_orders o
), counts AS (
    SELECT CAST((CAST(split_part(i.purchase_date, '-', 2) AS INTEGER) + 2) // 3 AS INTEGER) AS q, c.english AS category, count(*) AS items
    FROM items i JOIN label_names c ON c.kind = 'category' AND c.label = i.it.major_category
    GROUP BY 1, 2
)
SELECT CAST(q.q AS INTEGER) AS Quarter, c.english AS Category, CAST(coalesce(k.items, 0) AS BIGINT) AS Count
FROM (SELECT unnest(range(1, 5)) AS q) q CROSS JOIN label_names c
LEFT JOIN counts k ON k.q = q.q AND k.category = c.english
WHERE c.kind = 'category'
