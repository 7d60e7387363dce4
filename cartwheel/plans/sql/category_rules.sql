-- Category rules with support >= 0.02 and confidence >= 0.5, self-rules included.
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
), total AS (
    SELECT count(*) AS n FROM enriched_orders
), m AS (
    SELECT p.a, p.b, CAST(p.both_orders AS DOUBLE) / t.n AS support, CAST(p.both_orders AS DOUBLE) / s.orders AS confidence
    FROM pairs p JOIN singles s ON s.category = p.a CROSS JOIN total t
)
SELECT a AS Antecedent, b AS Consequent, support AS Support, confidence AS Confidence
FROM m WHERE support >= 0.02 AND confidence >= 0.5
ORDER BY 1, 2
