-- Distinct, complete records passing every rule, with the extracted fields.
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
)
SELECT DISTINCT * FROM fields WHERE id IS NOT NULL AND age IS NOT NULL AND income IS NOT NULL AND gender IS NOT NULL AND registration_date IS NOT NULL AND last_login IS NOT NULL AND purchase_history IS NOT NULL AND NOT isnan(income) AND NOT ((age < 0 OR age > 120) OR (income < 0) OR (purchase_avg_price < 0) OR (login_count < 0) OR (TRY_CAST(split_part(regexp_extract(registration_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 1) || '-' || lpad(split_part(regexp_extract(registration_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_extract(registration_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 3), 2, '0') AS DATE) > TRY_CAST(split_part(regexp_extract(last_login, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 1) || '-' || lpad(split_part(regexp_extract(last_login, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 2), 2, '0') || '-' || lpad(split_part(regexp_extract(last_login, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]|$)', 1), '-', 3), 2, '0') AS DATE)) OR regexp_matches(phone_number, '[a-zA-Z]'))
