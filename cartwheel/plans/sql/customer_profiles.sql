-- The latest usable value of every field of each customer.
WITH dated AS (
    SELECT *, TRY_CAST(last_login AS TIMESTAMPTZ) AS instant,
        coalesce(-epoch_us(TRY_CAST(last_login AS TIMESTAMPTZ)), 9223372036854775807) AS age_of
    FROM (SELECT DISTINCT * FROM user_records WHERE id IS NOT NULL)
)
SELECT id,
    (min({'age': age_of, 'value': age}) FILTER (age BETWEEN 0 AND 120)).value AS age,
    (min({'age': age_of, 'value': income}) FILTER (income >= 0 AND NOT isnan(income))).value AS income,
    (min({'age': age_of, 'value': upper(regexp_replace(gender, '^\s+|\s+$', '', 'g'))}) FILTER (regexp_replace(gender, '^\s+|\s+$', '', 'g') <> '')).value AS gender,
    (min({'age': age_of, 'value': regexp_replace(phone_number, '^\s+|\s+$', '', 'g')}) FILTER (regexp_replace(phone_number, '^\s+|\s+$', '', 'g') <> '' AND NOT regexp_matches(phone_number, '[a-zA-Z]'))).value AS phone_number,
    (min({'age': age_of, 'value': upper(regexp_replace(country, '^\s+|\s+$', '', 'g'))}) FILTER (regexp_replace(country, '^\s+|\s+$', '', 'g') <> '')).value AS country,
    (min({'age': age_of, 'value': is_active}) FILTER (is_active IS NOT NULL)).value AS is_active,
    (min({'age': age_of, 'value': credit_score}) FILTER (credit_score IS NOT NULL)).value AS credit_score,
    timezone('UTC', max(instant)) AS last_login, count(*) AS records
FROM dated GROUP BY id
