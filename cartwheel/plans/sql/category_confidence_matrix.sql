-- Wide 8 x 8 table of category-to-category confidence, one row per antecedent.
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
), total AS (
    SELECT count(*) AS n FROM enriched_orders
), m AS (
    SELECT x.english AS a, y.english AS b, CASE WHEN coalesce(s.orders, 0) > 0 THEN CAST(coalesce(p.both_orders, 0) AS DOUBLE) / s.orders ELSE 0.0 END AS v
    FROM cats x CROSS JOIN cats y CROSS JOIN total t
    LEFT JOIN pairs p ON p.a = x.english AND p.b = y.english
    LEFT JOIN singles s ON s.category = x.english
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
