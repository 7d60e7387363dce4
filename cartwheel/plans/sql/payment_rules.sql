-- Payment-to-category rules with support >= 0.01 and confidence >= 0.6.
WITH items AS (
    SELECT o.shard, o.payment_method, o.payment_status, o.purchase_date, unnest(o.items) AS it FROM enriched_orders o
), counts AS (
    SELECT p.english AS payment, c.english AS category, count(*) AS items
    FROM items i
    JOIN label_names p ON p.kind = 'payment' AND p.label = i.payment_method
    JOIN label_names c ON c.kind = 'category' AND c.label = i.it.major_category
    GROUP BY 1, 2
), totals AS (
    SELECT payment, sum(items) AS total FROM counts GROUP BY 1
), total AS (
    SELECT count(*) AS n FROM enriched_orders
), m AS (
    SELECT k.payment, k.category, CAST(k.items AS DOUBLE) / t.n AS support, CAST(k.items AS DOUBLE) / pt.total AS confidence
    FROM counts k JOIN totals pt ON pt.payment = k.payment CROSS JOIN total t
)
SELECT payment AS Payment, category AS Category, support AS Support, confidence AS Confidence
FROM m WHERE support >= 0.01 AND confidence >= 0.6 ORDER BY 1, 2
