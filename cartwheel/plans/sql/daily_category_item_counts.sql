-- Items and orders per purchase day and English category.
WITH numbered AS (
    SELECT row_number() OVER () AS oid, purchase_date, items FROM enriched_orders
), items AS (
    SELECT oid, purchase_date, unnest(items) AS it FROM numbered
)
SELECT make_date(CAST(split_part(i.purchase_date, '-', 1) AS INTEGER), CAST(split_part(i.purchase_date, '-', 2) AS INTEGER),
                 CAST(split_part(i.purchase_date, '-', 3) AS INTEGER)) AS day,
       l.english AS category, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT i.oid) AS BIGINT) AS orders
FROM items i JOIN label_names l ON l.kind = 'category' AND l.label = i.it.major_category
GROUP BY 1, 2
