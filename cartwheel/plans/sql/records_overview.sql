-- Summary statistics per column of the records, booleans skipped.
SELECT 'id' AS column_name, CAST(count(id) AS BIGINT) AS count, CAST(avg(id) AS DOUBLE) AS mean, CAST(stddev_samp(id) AS DOUBLE) AS stddev, CAST(min(id) AS DOUBLE) AS min_number, CAST(max(id) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM user_records
UNION ALL
SELECT 'age' AS column_name, CAST(count(age) AS BIGINT) AS count, CAST(avg(age) AS DOUBLE) AS mean, CAST(stddev_samp(age) AS DOUBLE) AS stddev, CAST(min(age) AS DOUBLE) AS min_number, CAST(max(age) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM user_records
UNION ALL
SELECT 'income' AS column_name, CAST(count(income) AS BIGINT) AS count, CAST(avg(income) AS DOUBLE) AS mean, CAST(stddev_samp(income) AS DOUBLE) AS stddev, CAST(min(income) AS DOUBLE) AS min_number, CAST(max(income) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM user_records
UNION ALL
SELECT 'gender' AS column_name, CAST(count(gender) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(gender) AS min_text, max(gender) AS max_text FROM user_records
UNION ALL
SELECT 'registration_date' AS column_name, CAST(count(registration_date) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(registration_date) AS min_text, max(registration_date) AS max_text FROM user_records
UNION ALL
SELECT 'last_login' AS column_name, CAST(count(last_login) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(last_login) AS min_text, max(last_login) AS max_text FROM user_records
UNION ALL
SELECT 'phone_number' AS column_name, CAST(count(phone_number) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(phone_number) AS min_text, max(phone_number) AS max_text FROM user_records
UNION ALL
SELECT 'purchase_history' AS column_name, CAST(count(purchase_history) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(purchase_history) AS min_text, max(purchase_history) AS max_text FROM user_records
UNION ALL
SELECT 'login_history' AS column_name, CAST(count(login_history) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(login_history) AS min_text, max(login_history) AS max_text FROM user_records
UNION ALL
SELECT 'country' AS column_name, CAST(count(country) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(country) AS min_text, max(country) AS max_text FROM user_records
UNION ALL
SELECT 'credit_score' AS column_name, CAST(count(credit_score) AS BIGINT) AS count, CAST(avg(credit_score) AS DOUBLE) AS mean, CAST(stddev_samp(credit_score) AS DOUBLE) AS stddev, CAST(min(credit_score) AS DOUBLE) AS min_number, CAST(max(credit_score) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM user_records
