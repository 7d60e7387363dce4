-- Rows before and after whole-row deduplication.
WITH s AS (SELECT (SELECT count(*) FROM user_records) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_records)) AS d)
SELECT CAST(n AS BIGINT) AS rows_before, CAST(d AS BIGINT) AS rows_after, CAST(n - d AS BIGINT) AS removed_rows,
       CASE WHEN n > 0 THEN CAST(n - d AS DOUBLE) / n END AS removed_share
FROM s
