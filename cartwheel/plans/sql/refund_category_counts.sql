-- Items per (English refund state, English category), with each state's item total.
WITH items AS (
    SELECT o.shard, o.payment_method, o.payment_status, o.purchase_date, unnest(o.items) AS it FROM enriched_orders o
), counts AS (
    SELECT r.english AS status, c.english AS category, count(*) AS items
    FROM items i
    JOIN label_names r ON r.kind = 'refund' AND r.label = i.payment_status
    JOIN label_names c ON c.kind = 'category' AND c.label = i.it.major_category
    GROUP BY 1, 2
)
SELECT status, category, CAST(items AS BIGINT) AS items,
       CAST(sum(items) OVER (PARTITION BY status) AS BIGINT) AS status_items
FROM counts
