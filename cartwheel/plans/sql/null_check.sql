-- Null count and share of each required column, with the total row count.
SELECT 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE id IS NULL) AS DOUBLE) / count(*) END AS null_share, CAST(count(*) AS BIGINT) AS total_rows FROM user_records
UNION ALL
SELECT 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE age IS NULL) AS DOUBLE) / count(*) END AS null_share, CAST(count(*) AS BIGINT) AS total_rows FROM user_records
UNION ALL
SELECT 'income' AS column_name, CAST(count(*) FILTER (WHERE income IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE income IS NULL) AS DOUBLE) / count(*) END AS null_share, CAST(count(*) AS BIGINT) AS total_rows FROM user_records
UNION ALL
SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE gender IS NULL) AS DOUBLE) / count(*) END AS null_share, CAST(count(*) AS BIGINT) AS total_rows FROM user_records
UNION ALL
SELECT 'registration_date' AS column_name, CAST(count(*) FILTER (WHERE registration_date IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE registration_date IS NULL) AS DOUBLE) / count(*) END AS null_share, CAST(count(*) AS BIGINT) AS total_rows FROM user_records
UNION ALL
SELECT 'last_login' AS column_name, CAST(count(*) FILTER (WHERE last_login IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE last_login IS NULL) AS DOUBLE) / count(*) END AS null_share, CAST(count(*) AS BIGINT) AS total_rows FROM user_records
UNION ALL
SELECT 'purchase_history' AS column_name, CAST(count(*) FILTER (WHERE purchase_history IS NULL) AS BIGINT) AS null_count, CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE purchase_history IS NULL) AS DOUBLE) / count(*) END AS null_share, CAST(count(*) AS BIGINT) AS total_rows FROM user_records
