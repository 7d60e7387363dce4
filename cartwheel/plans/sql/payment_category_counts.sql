-- Items per (English payment, English category), with each payment's item total.
WITH items AS (
    SELECT o.shard, o.payment_method, o.payment_status, o.purchase_date, unnest(o.items) AS it FROM enriched_orders o
), counts AS (
    SELECT p.english AS payment, c.english AS category, count(*) AS items
    FROM items i
    JOIN label_names p ON p.kind = 'payment' AND p.label = i.payment_method
    JOIN label_names c ON c.kind = 'category' AND c.label = i.it.major_category
    GROUP BY 1, 2
)
SELECT payment, category, CAST(items AS BIGINT) AS items,
       CAST(sum(items) OVER (PARTITION BY payment) AS BIGINT) AS payment_items
FROM counts
