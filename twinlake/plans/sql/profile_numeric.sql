-- Numeric column profile of holidays.
WITH num AS (
  SELECT column_name, x, k
  FROM (SELECT CAST(holiday_id AS DOUBLE) AS holiday_id__x, CAST(holiday_id AS VARCHAR) AS holiday_id__k, CAST(shift_days AS DOUBLE) AS shift_days__x, CAST(shift_days AS VARCHAR) AS shift_days__k, CAST(year AS DOUBLE) AS year__x, CAST(year AS VARCHAR) AS year__k, CAST(days_off AS DOUBLE) AS days_off__x, CAST(days_off AS VARCHAR) AS days_off__k FROM holidays)
  UNPIVOT INCLUDE NULLS ((x, k) FOR column_name IN ((holiday_id__x, holiday_id__k) AS holiday_id, (shift_days__x, shift_days__k) AS shift_days, (year__x, year__k) AS year, (days_off__x, days_off__k) AS days_off))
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
SELECT column_name, row_count, missing_count, distinct_count, mean, stddev, skewness, kurtosis,
       CAST(q25 AS DOUBLE) AS q25, CAST(q50 AS DOUBLE) AS q50, CAST(q75 AS DOUBLE) AS q75, min_value, max_value
FROM num_stats
