-- Column and row counts of patients, holidays and claims.
SELECT 'patients' AS table_name, CAST(21 AS BIGINT) AS n_columns, CAST(count(*) AS BIGINT) AS n_rows FROM patients
UNION ALL SELECT 'holidays', CAST(11 AS BIGINT), CAST(count(*) AS BIGINT) FROM holidays
UNION ALL SELECT 'claims', CAST(15 AS BIGINT), CAST(count(*) AS BIGINT) FROM claims
