-- Rows before, incomplete rows removed, rows after.
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT (id IS NOT NULL AND age IS NOT NULL AND income IS NOT NULL AND gender IS NOT NULL AND registration_date IS NOT NULL AND last_login IS NOT NULL AND purchase_history IS NOT NULL) OR isnan(income)) AS m FROM user_records)
SELECT CAST(n AS BIGINT) AS rows_before, CAST(m AS BIGINT) AS removed_rows, CAST(n - m AS BIGINT) AS rows_after,
       CASE WHEN n > 0 THEN CAST(m AS DOUBLE) / n END AS removed_share
FROM s
