-- The twenty products with most purchased items; ties by product id.
WITH numbered AS (
    SELECT row_number() OVER () AS oid, items FROM enriched_orders
), items AS (
    SELECT oid, unnest(items) AS it FROM numbered
), per_product AS (
    SELECT it.id AS product_id, min(it.category) AS category, count(*) AS items, count(DISTINCT oid) AS orders
    FROM items GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY items DESC, product_id) AS INTEGER) AS rank, product_id, category,
       CAST(items AS BIGINT) AS items, CAST(orders AS BIGINT) AS orders
FROM per_product
ORDER BY items DESC, product_id
LIMIT 20
