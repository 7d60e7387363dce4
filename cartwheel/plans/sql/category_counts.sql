-- Orders whose basket holds each English major category.
WITH numbered AS (
    SELECT row_number() OVER () AS oid, items FROM enriched_orders
), held AS (
    SELECT DISTINCT i.oid, l.english AS category
    FROM (SELECT oid, unnest(items) AS it FROM numbered) i
    JOIN label_names l ON l.kind = 'category' AND l.label = i.it.major_category
)
SELECT category, CAST(count(*) AS BIGINT) AS orders FROM held GROUP BY category
