-- Items priced strictly above 5000 per English payment name.
WITH items AS (
    SELECT o.shard, o.payment_method, o.payment_status, o.purchase_date, unnest(o.items) AS it FROM enriched_orders o
)
SELECT p.english AS payment, CAST(count(*) AS BIGINT) AS items
FROM items i JOIN label_names p ON p.kind = 'payment' AND p.label = i.payment_method
WHERE i.it.price > 5000
GROUP BY 1
