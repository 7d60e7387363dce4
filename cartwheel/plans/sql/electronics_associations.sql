-- From raw records and the catalog: support and confidence from Electronics to each other category.
WITH parsed AS (
    SELECT row_number() OVER () AS rid, r.*,
        CASE WHEN json_valid(purchase_history) THEN CAST(purchase_history AS JSON) END AS doc
    FROM user_records r
), elems AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.items') = 'ARRAY'
                   THEN json_extract(doc, '$.items[*]') END AS elems
    FROM parsed
), screened AS (
    SELECT *,
        CASE WHEN purchase_history IS NULL THEN 'null_document'
             WHEN doc IS NULL THEN 'invalid_json'
             WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
             WHEN elems IS NULL THEN 'no_items'
             WHEN NOT coalesce(list_bool_and(list_transform(elems,
                      lambda e: json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'id'))), true)
             THEN 'item_without_id' END AS reason
    FROM elems
), accepted AS (
    SELECT rid, id,
        list_transform(elems, lambda e:
            CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.id') AS BIGINT)
                 WHEN json_type(e, '$.id') = 'DOUBLE'
                      AND CAST(json_extract(e, '$.id') AS DOUBLE) = floor(CAST(json_extract(e, '$.id') AS DOUBLE))
                 THEN TRY_CAST(CAST(json_extract(e, '$.id') AS DOUBLE) AS BIGINT) END) AS item_ids,
        CASE WHEN json_type(doc, '$.payment_method') = 'VARCHAR' THEN json_extract_string(doc, '$.payment_method') END AS payment_method,
        CASE WHEN json_type(doc, '$.payment_status') = 'VARCHAR' THEN json_extract_string(doc, '$.payment_status') END AS payment_status,
        CASE WHEN json_type(doc, '$.purchase_date') = 'VARCHAR' THEN json_extract_string(doc, '$.purchase_date') END AS purchase_date
    FROM screened WHERE reason IS NULL
), lists AS (
    SELECT catalog_id, json_extract(body, '$.products[*]') AS l FROM product_catalog
), entries AS (
    SELECT catalog_id, unnest(l) AS e, unnest(generate_series(0, len(l) - 1)) AS position FROM lists
), catalog AS (
    SELECT catalog_id, CAST(position AS INTEGER) AS position,
        CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.id') AS BIGINT)
             WHEN json_type(e, '$.id') = 'DOUBLE'
                  AND CAST(json_extract(e, '$.id') AS DOUBLE) = floor(CAST(json_extract(e, '$.id') AS DOUBLE))
             THEN TRY_CAST(CAST(json_extract(e, '$.id') AS DOUBLE) AS BIGINT) END AS id,
        CASE WHEN json_type(e, '$.category') = 'VARCHAR' THEN json_extract_string(e, '$.category') END AS category,
        CASE WHEN json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.price') AS DOUBLE) END AS price
    FROM entries
), taxonomy AS (
    SELECT minor_category, arg_max(major_category, entry_no) AS major_category FROM category_map GROUP BY 1
), classified AS (
    SELECT c.*, coalesce(t.major_category, '其他') AS major_category
    FROM catalog c LEFT JOIN taxonomy t ON t.minor_category = c.category
), product_index AS (
    SELECT id, arg_max(category, position) AS category, arg_max(price, position) AS price,
           arg_max(major_category, position) AS major_category
    FROM classified WHERE id IS NOT NULL GROUP BY id
), exploded AS (
    SELECT rid, id, payment_method, payment_status, purchase_date,
           unnest(item_ids) AS product_id, unnest(generate_series(0, len(item_ids) - 1)) AS item_pos
    FROM accepted
), matched AS (
    SELECT x.*, p.category, p.price, p.major_category
    FROM exploded x JOIN product_index p ON p.id = x.product_id
), orders AS (
    SELECT rid, list({'category': category, 'price': price, 'major_category': major_category, 'id': product_id} ORDER BY item_pos) AS items,
           any_value(payment_method) AS payment_method, any_value(payment_status) AS payment_status,
           any_value(purchase_date) AS purchase_date, CAST(count(*) AS INTEGER) AS item_count
    FROM matched GROUP BY rid
), held AS (
    SELECT DISTINCT m.rid, l.english AS category
    FROM matched m JOIN label_names l ON l.kind = 'category' AND l.label = m.major_category
), total AS (
    SELECT count(*) AS n FROM orders
), both_held AS (
    SELECT b.category, count(*) AS both_orders FROM held a JOIN held b ON a.rid = b.rid
    WHERE a.category = 'Electronics' GROUP BY 1
), focus AS (
    SELECT count(*) AS f FROM held WHERE category = 'Electronics'
)
SELECT c.english AS category, CAST(coalesce(w.both_orders, 0) AS BIGINT) AS orders_with_both,
       CASE WHEN t.n > 0 THEN CAST(coalesce(w.both_orders, 0) AS DOUBLE) / t.n ELSE 0.0 END AS support,
       CASE WHEN f.f > 0 THEN CAST(coalesce(w.both_orders, 0) AS DOUBLE) / f.f ELSE 0.0 END AS confidence
FROM label_names c CROSS JOIN total t CROSS JOIN focus f
LEFT JOIN both_held w ON w.category = c.english
WHERE c.kind = 'category' AND c.english <> 'Electronics'
