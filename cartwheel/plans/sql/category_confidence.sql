-- Confidence of every ordered pair of English categories: orders holding both / orders holding the first.
WITH numbered AS (
    SELECT row_number() OVER () AS oid, items FROM enriched_orders
), held AS (
    SELECT DISTINCT i.oid, l.english AS category
    FROM (SELECT oid, unnest(items) AS it FROM numbered) i
    JOIN label_names l ON l.kind = 'category' AND l.label = i.it.major_category
), pairs AS (
    SELECT a.category AS a, b.category AS b, count(*) AS both_orders
    FROM held a JOIN held b ON a.oid = b.oid GROUP BY 1, 2
), singles AS (
    SELECT category, count(*) AS orders FROM held GROUP BY 1
), cats AS (
    SELECT english FROM label_names WHERE kind = 'category'
)
SELECT x.english AS antecedent, y.english AS consequent,
       CASE WHEN coalesce(s.orders, 0) > 0 THEN CAST(coalesce(p.both_orders, 0) AS DOUBLE) / s.orders ELSE 0.0 END AS confidence
FROM cats x CROSS JOIN cats y
LEFT JOIN pairs p ON p.a = x.english AND p.b = y.english
LEFT JOIN singles s ON s.category = x.english
