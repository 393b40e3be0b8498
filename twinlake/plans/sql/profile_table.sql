-- Profile of every profiled column of patients, one fixed-schema row per column.
WITH cols AS (SELECT * FROM (VALUES ('record_id', 'numeric', 1), ('age', 'numeric', 2), ('sex', 'numeric', 3), ('bmi', 'numeric', 4), ('bp', 'numeric', 5), ('s1', 'numeric', 6), ('s2', 'numeric', 7), ('s3', 'numeric', 8), ('s4', 'numeric', 9), ('s5', 'numeric', 10), ('s6', 'numeric', 11), ('hba1c', 'numeric', 12), ('copay', 'numeric', 13), ('y', 'numeric', 14), ('clinic_code', 'string', 15), ('notes', 'string', 16), ('risk_band', 'string', 17), ('visit_ts', 'timestamp', 18), ('enrolled_on', 'timestamp', 19), ('smoker', 'boolean', 20)) v(column_name, kind, ordinal)),
num AS (
  SELECT column_name, x, k
  FROM (SELECT CAST(record_id AS DOUBLE) AS record_id__x, CAST(record_id AS VARCHAR) AS record_id__k, CAST(age AS DOUBLE) AS age__x, CAST(age AS VARCHAR) AS age__k, CAST(sex AS DOUBLE) AS sex__x, CAST(sex AS VARCHAR) AS sex__k, CAST(bmi AS DOUBLE) AS bmi__x, CAST(bmi + 0.0 AS VARCHAR) AS bmi__k, CAST(bp AS DOUBLE) AS bp__x, CAST(bp + 0.0 AS VARCHAR) AS bp__k, CAST(s1 AS DOUBLE) AS s1__x, CAST(s1 AS VARCHAR) AS s1__k, CAST(s2 AS DOUBLE) AS s2__x, CAST(s2 + 0.0 AS VARCHAR) AS s2__k, CAST(s3 AS DOUBLE) AS s3__x, CAST(s3 + 0.0 AS VARCHAR) AS s3__k, CAST(s4 AS DOUBLE) AS s4__x, CAST(s4 + 0.0 AS VARCHAR) AS s4__k, CAST(s5 AS DOUBLE) AS s5__x, CAST(s5 + 0.0 AS VARCHAR) AS s5__k, CAST(s6 AS DOUBLE) AS s6__x, CAST(s6 AS VARCHAR) AS s6__k, CAST(hba1c AS DOUBLE) AS hba1c__x, CAST(hba1c + 0.0 AS VARCHAR) AS hba1c__k, CAST(copay AS DOUBLE) AS copay__x, CAST(copay AS VARCHAR) AS copay__k, CAST(y AS DOUBLE) AS y__x, CAST(y AS VARCHAR) AS y__k FROM patients)
  UNPIVOT INCLUDE NULLS ((x, k) FOR column_name IN ((record_id__x, record_id__k) AS record_id, (age__x, age__k) AS age, (sex__x, sex__k) AS sex, (bmi__x, bmi__k) AS bmi, (bp__x, bp__k) AS bp, (s1__x, s1__k) AS s1, (s2__x, s2__k) AS s2, (s3__x, s3__k) AS s3, (s4__x, s4__k) AS s4, (s5__x, s5__k) AS s5, (s6__x, s6__k) AS s6, (hba1c__x, hba1c__k) AS hba1c, (copay__x, copay__k) AS copay, (y__x, y__k) AS y))
),
num_mu AS (
  SELECT column_name, avg(x) AS mu FROM num GROUP BY column_name
),
num_stats AS (
  SELECT v.column_name,
         CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(x) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT k) AS BIGINT) AS distinct_count,
         CAST(count(x) AS BIGINT) AS n,
         avg(x) AS mean,
         stddev_samp(x) AS stddev,
         CASE WHEN avg((x - mu) * (x - mu)) > 0
              THEN avg((x - mu) * (x - mu) * (x - mu)) / pow(avg((x - mu) * (x - mu)), 1.5) END AS skewness,
         CASE WHEN avg((x - mu) * (x - mu)) > 0
              THEN avg((x - mu) * (x - mu) * (x - mu) * (x - mu)) / pow(avg((x - mu) * (x - mu)), 2) - 3 END AS kurtosis,
         quantile_disc(x, 0.25) AS q25,
         quantile_disc(x, 0.5) AS q50,
         quantile_disc(x, 0.75) AS q75,
         min(x) AS min_value,
         max(x) AS max_value
  FROM num v JOIN num_mu m USING (column_name) GROUP BY v.column_name
),
str AS (
  SELECT column_name, CASE WHEN s IS NULL OR trim(s, ' ') = '' THEN NULL ELSE s END AS v
  FROM (SELECT clinic_code, notes, risk_band FROM patients)
  UNPIVOT INCLUDE NULLS (s FOR column_name IN (clinic_code, notes, risk_band))
),
str_stats AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT v) AS BIGINT) AS distinct_count
  FROM str GROUP BY column_name
),
str_mode AS (
  SELECT column_name, v AS mode_value, n AS mode_count FROM (
    SELECT column_name, v, CAST(count(*) AS BIGINT) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v ASC) AS rn
    FROM str WHERE v IS NOT NULL GROUP BY column_name, v) WHERE rn = 1
),
tss AS (
  SELECT column_name, v
  FROM (SELECT CAST(visit_ts AS TIMESTAMP) AS visit_ts, CAST(enrolled_on AS TIMESTAMP) AS enrolled_on FROM patients)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (visit_ts, enrolled_on))
),
tss_stats AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
         min(v) AS min_time, max(v) AS max_time
  FROM tss GROUP BY column_name
),
bools AS (
  SELECT column_name, v
  FROM (SELECT smoker FROM patients)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (smoker))
),
bools_stats AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(v) AS BIGINT) AS missing_count,
         CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
         CAST(count(*) FILTER (WHERE v) AS BIGINT) AS true_count,
         CAST(count(*) FILTER (WHERE NOT v) AS BIGINT) AS false_count
  FROM bools GROUP BY column_name
)
SELECT 'patients' AS table_name, c.kind, CAST(c.ordinal AS INTEGER) AS ordinal, c.column_name,
       coalesce(n.row_count, s.row_count, ts.row_count, b.row_count) AS row_count,
       coalesce(n.missing_count, s.missing_count, ts.missing_count, b.missing_count) AS missing_count,
       coalesce(n.distinct_count, s.distinct_count, ts.distinct_count, b.distinct_count) AS distinct_count,
       n.mean, n.stddev, n.skewness, n.kurtosis,
       CAST(n.q25 AS DOUBLE) AS q25, CAST(n.q50 AS DOUBLE) AS q50, CAST(n.q75 AS DOUBLE) AS q75,
       n.min_value, n.max_value, ts.min_time, ts.max_time,
       m.mode_value, CASE WHEN c.kind = 'string' THEN coalesce(m.mode_count, 0) END AS mode_count,
       b.true_count, b.false_count
FROM cols c
LEFT JOIN num_stats n ON n.column_name = c.column_name AND c.kind = 'numeric'
LEFT JOIN str_stats s ON s.column_name = c.column_name AND c.kind = 'string'
LEFT JOIN str_mode m ON m.column_name = c.column_name AND c.kind = 'string'
LEFT JOIN tss_stats ts ON ts.column_name = c.column_name AND c.kind = 'timestamp'
LEFT JOIN bools_stats b ON b.column_name = c.column_name AND c.kind = 'boolean'
ORDER BY ordinal
