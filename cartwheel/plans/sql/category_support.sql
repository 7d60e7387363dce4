-- Support of every ordered pair of English categories: orders holding both / all orders.
WITH numbered AS (
    SELECT row_number() OVER () AS oid, items FROM enriched_orders
), held AS (
    SELECT DISTINCT i.oid, l.english AS category
    FROM (SELECT oid, unnest(items) AS it FROM numbered) i
    JOIN label_names l ON l.kind = 'category' AND l.label = i.it.major_category
), pairs AS (
    SELECT a.category AS a, b.category AS b, count(*) AS both_orders
    FROM held a JOIN held b ON a.oid = b.oid GROUP BY 1, 2
), cats AS (
    SELECT english FROM label_names WHERE kind = 'category'
), total AS (
    SELECT count(*) AS n FROM enriched_orders
)
SELECT x.english AS antecedent, y.english AS consequent,
       CASE WHEN t.n > 0 THEN CAST(coalesce(p.both_orders, 0) AS DOUBLE) / t.n ELSE 0.0 END AS support
FROM cats x CROSS JOIN cats y CROSS JOIN total t
LEFT JOIN pairs p ON p.a = x.english AND p.b = y.english
