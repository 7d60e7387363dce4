-- Orders holding each ordered pair of English major categories, self-pairs included.
WITH numbered AS (
    SELECT row_number() OVER () AS oid, items FROM enriched_orders
), held AS (
    SELECT DISTINCT i.oid, l.english AS category
    FROM (SELECT oid, unnest(items) AS it FROM numbered) i
    JOIN label_names l ON l.kind = 'category' AND l.label = i.it.major_category
)
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS orders
FROM held a JOIN held b ON a.oid = b.oid
GROUP BY 1, 2
