-- Moments of every numeric column of patients.
WITH num AS (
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
)
SELECT column_name, n, mean, stddev, min_value, max_value, skewness, kurtosis FROM num_stats
