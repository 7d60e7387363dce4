-- One row per distinct record.
SELECT DISTINCT * FROM user_records
