-- One row per purchased item with English category, payment, refund state and quarter.
WITH items AS (
    SELECT o.shard, o.payment_method, o.payment_status, o.purchase_date, unnest(o.items) AS it FROM enriched_orders o
)
SELECT i.shard, c.english AS category, i.it.price AS price, p.english AS payment, r.english AS refund_status,
       CAST((CAST(split_part(i.purchase_date, '-', 2) AS INTEGER) + 2) // 3 AS INTEGER) AS quarter
FROM items i
JOIN label_names c ON c.kind = 'category' AND c.label = i.it.major_category
JOIN label_names p ON p.kind = 'payment' AND p.label = i.payment_method
LEFT JOIN label_names r ON r.kind = 'refund' AND r.label = i.payment_status
