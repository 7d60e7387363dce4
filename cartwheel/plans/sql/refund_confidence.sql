-- Refund-state-to-category confidence for all 2 x 8 pairs of English names.
WITH items AS (
    SELECT o.shard, o.payment_method, o.payment_status, o.purchase_date, unnest(o.items) AS it FROM enriched_orders o
), counts AS (
    SELECT r.english AS status, c.english AS category, count(*) AS items
    FROM items i
    JOIN label_names r ON r.kind = 'refund' AND r.label = i.payment_status
    JOIN label_names c ON c.kind = 'category' AND c.label = i.it.major_category
    GROUP BY 1, 2
), totals AS (
    SELECT status, sum(items) AS total FROM counts GROUP BY 1
), total AS (
    SELECT count(*) AS n FROM enriched_orders
)
SELECT r.english AS status, c.english AS category, CASE WHEN coalesce(st.total, 0) > 0 THEN CAST(coalesce(k.items, 0) AS DOUBLE) / st.total ELSE 0.0 END AS confidence
FROM label_names r CROSS JOIN label_names c CROSS JOIN total t
LEFT JOIN counts k ON k.status = r.english AND k.category = c.english
LEFT JOIN totals st ON st.status = r.english
WHERE r.kind = 'refund' AND c.kind = 'category'
