-- Refund-state-to-category rules with support >= 0.005 and confidence >= 0.4.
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
), m AS (
    SELECT k.status, k.category, CAST(k.items AS DOUBLE) / t.n AS support, CAST(k.items AS DOUBLE) / st.total AS confidence
    FROM counts k JOIN totals st ON st.status = k.status CROSS JOIN total t
)
SELECT status AS Status, category AS Category, support AS Support, confidence AS Confidence
FROM m WHERE support >= 0.005 AND confidence >= 0.4 ORDER BY 1, 2
