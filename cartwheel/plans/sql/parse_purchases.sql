-- Accepted purchase documents as item ids, payment, status and date.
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
)
SELECT id, item_ids, payment_method, payment_status, purchase_date FROM accepted
