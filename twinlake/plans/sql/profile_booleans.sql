-- Boolean column profile of patients, holidays and claims.
WITH pa_bools AS (
  SELECT column_name, v
  FROM (SELECT smoker FROM patients)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (smoker))
),
pa_bools_stats AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
         CAST(count(*) FILTER (WHERE v) AS BIGINT) AS true_count,
         CAST(count(*) FILTER (WHERE NOT v) AS BIGINT) AS false_count
  FROM pa_bools GROUP BY column_name
),
ho_bools AS (
  SELECT column_name, v
  FROM (SELECT is_public FROM holidays)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (is_public))
),
ho_bools_stats AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
         CAST(count(*) FILTER (WHERE v) AS BIGINT) AS true_count,
         CAST(count(*) FILTER (WHERE NOT v) AS BIGINT) AS false_count
  FROM ho_bools GROUP BY column_name
),
cl_bools AS (
  SELECT column_name, v
  FROM (SELECT is_emergency FROM claims)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (is_emergency))
),
cl_bools_stats AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
         CAST(count(*) FILTER (WHERE v) AS BIGINT) AS true_count,
         CAST(count(*) FILTER (WHERE NOT v) AS BIGINT) AS false_count
  FROM cl_bools GROUP BY column_name
)
SELECT 'patients' AS table_name, column_name, row_count, missing_count, distinct_count, true_count, false_count FROM pa_bools_stats
UNION ALL
SELECT 'holidays' AS table_name, column_name, row_count, missing_count, distinct_count, true_count, false_count FROM ho_bools_stats
UNION ALL
SELECT 'claims' AS table_name, column_name, row_count, missing_count, distinct_count, true_count, false_count FROM cl_bools_stats
