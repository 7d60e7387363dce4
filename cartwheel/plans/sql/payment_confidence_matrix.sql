-- Wide 7 x 8 table of payment-to-category confidence.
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
    SELECT p.english AS a, c.english AS b, CASE WHEN coalesce(pt.total, 0) > 0 THEN CAST(coalesce(k.items, 0) AS DOUBLE) / pt.total ELSE 0.0 END AS v
    FROM label_names p CROSS JOIN label_names c CROSS JOIN total t
    LEFT JOIN counts k ON k.payment = p.english AND k.category = c.english
    LEFT JOIN totals pt ON pt.payment = p.english
    WHERE p.kind = 'payment' AND c.kind = 'category'
)
SELECT a AS label,
       max(CASE WHEN b = 'Apparel' THEN v END) AS Apparel,
       max(CASE WHEN b = 'Automotive' THEN v END) AS Automotive,
       max(CASE WHEN b = 'Baby' THEN v END) AS Baby,
       max(CASE WHEN b = 'Electronics' THEN v END) AS Electronics,
       max(CASE WHEN b = 'Food' THEN v END) AS Food,
       max(CASE WHEN b = 'Home' THEN v END) AS Home,
       max(CASE WHEN b = 'Office' THEN v END) AS Office,
       max(CASE WHEN b = 'Sports' THEN v END) AS Sports
FROM m GROUP BY a
