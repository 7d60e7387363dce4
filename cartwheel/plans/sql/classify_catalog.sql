-- Catalog entries with the major category of the taxonomy, 其他 when unknown.
WITH lists AS (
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
)
SELECT catalog_id, position, id, category, price, major_category FROM classified
