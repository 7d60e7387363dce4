-- For every product, the ten other products in most of its orders.
WITH held AS (
    SELECT DISTINCT o, item.id AS id FROM (SELECT row_number() OVER () AS o, unnest(items) AS item FROM enriched_orders)
), totals AS (
    SELECT id, count(*) AS n FROM held GROUP BY id
), pairs AS (
    SELECT a.id AS product_id, b.id AS other_id, count(*) AS orders
    FROM held a JOIN held b ON a.o = b.o AND a.id <> b.id GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS INTEGER) AS rank FROM pairs
)
SELECT product_id, rank, other_id, orders, orders / n AS confidence
FROM ranked JOIN totals ON id = product_id WHERE rank <= 10
