-- Items per quarter of the year, all categories and years together.
WITH items AS (
    SELECT o.shard, o.payment_method, o.payment_status, o.purchase_date, unnest(o.items) AS it FROM enriched_orders o
)
SELECT CAST((CAST(split_part(i.purchase_date, '-', 2) AS INTEGER) + 2) // 3 AS INTEGER) AS quarter, CAST(count(*) AS BIGINT) AS items
FROM items i GROUP BY 1
