-- For every pair of categories, the customers who buy the second on a later day than the first.
WITH docs AS (
    SELECT r.*,
        CASE WHEN json_valid(purchase_history) THEN CAST(purchase_history AS JSON) END AS pdoc,
        CASE WHEN json_valid(login_history) THEN CAST(login_history AS JSON) END AS ldoc
    FROM user_records r
), raw_fields AS (
    SELECT *,
        CASE WHEN json_type(pdoc) = 'OBJECT' THEN
            CASE WHEN json_type(pdoc, '$.avg_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(pdoc, '$.avg_price') AS DOUBLE)
                 WHEN json_type(pdoc, '$.avg_price') = 'VARCHAR' AND regexp_matches(json_extract_string(pdoc, '$.avg_price'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                 THEN CAST(json_extract_string(pdoc, '$.avg_price') AS DOUBLE) END END AS purchase_avg_price,
        CASE WHEN json_type(ldoc) = 'OBJECT' THEN
            CASE WHEN json_type(ldoc, '$.login_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(ldoc, '$.login_count') AS DOUBLE)
                 WHEN json_type(ldoc, '$.login_count') = 'VARCHAR' AND regexp_matches(json_extract_string(ldoc, '$.login_count'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                 THEN CAST(json_extract_string(ldoc, '$.login_count') AS DOUBLE) END END AS raw_login
    FROM docs
), fields AS (
    SELECT id, age, income, gender, registration_date, last_login, phone_number, purchase_history, login_history,
        country, is_active, credit_score, purchase_avg_price,
        CASE WHEN trunc(raw_login) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(raw_login) AS INTEGER) END AS login_count
    FROM raw_fields
), cleaned AS (
    SELECT DISTINCT id, age, income, gender, registration_date, last_login, phone_number, purchase_history, login_history, country, is_active, credit_score FROM fields WHERE id IS NOT NULL AND age IS NOT NULL AND income IS NOT NULL AND gender IS NOT NULL AND registration_date IS NOT NULL AND last_login IS NOT NULL AND purchase_history IS NOT NULL AND NOT isnan(income) AND NOT ((age < 0 OR age > 120) OR (income < 0) OR (purchase_avg_price < 0) OR (login_count < 0) OR (TRY_CAST(split_part(regexp_extract(registration_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 1) || '-' || lpad(split_part(regexp_extract(registration_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_extract(registration_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 3), 2, '0') AS DATE) > TRY_CAST(split_part(regexp_extract(last_login, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 1) || '-' || lpad(split_part(regexp_extract(last_login, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_extract(last_login, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 3), 2, '0') AS DATE)) OR regexp_matches(phone_number, '[a-zA-Z]'))
), parsed AS (
    SELECT row_number() OVER () AS rid, r.*,
        CASE WHEN json_valid(purchase_history) THEN CAST(purchase_history AS JSON) END AS doc
    FROM cleaned r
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
), bought AS (
    SELECT DISTINCT id, english AS category, TRY_CAST(
        split_part(purchase_date, '-', 1) || '-' || lpad(split_part(purchase_date, '-', 2), 2, '0') || '-' || lpad(split_part(purchase_date, '-', 3), 2, '0') AS DATE) AS day
    FROM matched JOIN label_names ON label = major_category AND kind = 'category'
), names AS (
    SELECT DISTINCT english FROM label_names WHERE kind = 'category'
), followed AS (
    SELECT a.category AS first_category, b.category AS later_category, count(DISTINCT a.id) AS customers
    FROM bought a JOIN bought b ON a.id = b.id AND a.day < b.day GROUP BY 1, 2
), holders AS (
    SELECT category, count(DISTINCT id) AS n FROM bought GROUP BY 1
)
SELECT x.english AS first_category, y.english AS later_category, coalesce(customers, 0) AS customers,
    coalesce(customers / nullif((SELECT count(DISTINCT id) FROM bought), 0), 0.0) AS support, coalesce(customers / n, 0.0) AS confidence
FROM names x CROSS JOIN names y
LEFT JOIN followed ON first_category = x.english AND later_category = y.english
LEFT JOIN holders ON category = x.english
