-- Timestamp and date column profile of patients and claims; instants as UTC wall clock.
WITH pa_tss AS (
  SELECT column_name, v
  FROM (SELECT CAST(visit_ts AS TIMESTAMP) AS visit_ts, CAST(enrolled_on AS TIMESTAMP) AS enrolled_on FROM patients)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (visit_ts, enrolled_on))
),
pa_tss_stats AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
         min(v) AS min_time, max(v) AS max_time
  FROM pa_tss GROUP BY column_name
),
cl_tss AS (
  SELECT column_name, v
  FROM (SELECT CAST(service_ts AS TIMESTAMP) AS service_ts, CAST(received_ts AS TIMESTAMP) AS received_ts FROM claims)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (service_ts, received_ts))
),
cl_tss_stats AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
         min(v) AS min_time, max(v) AS max_time
  FROM cl_tss GROUP BY column_name
)
SELECT 'patients' AS table_name, column_name, row_count, missing_count, distinct_count, min_time, max_time FROM pa_tss_stats
UNION ALL
SELECT 'claims' AS table_name, column_name, row_count, missing_count, distinct_count, min_time, max_time FROM cl_tss_stats
