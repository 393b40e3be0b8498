-- Pearson correlation of every ordered pair of numeric columns of patients, over rows where both are present.
WITH half AS (
SELECT 'record_id' AS column_a, 'record_id' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(record_id AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(record_id AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 'age' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(age AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(age AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(age AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 'sex' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(sex AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(sex AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(sex AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 'bmi' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(bmi AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(bmi AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 'bp' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(bp AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(bp AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(bp AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 's1' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(s1 AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(s1 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 's2' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(s2 AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(s2 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 's3' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(s3 AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(s3 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 'record_id' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(record_id AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(record_id AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(record_id AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(record_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(record_id AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 'age' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(age AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(age AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(age AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 'sex' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(sex AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(sex AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(sex AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 'bmi' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(bmi AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(bmi AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 'bp' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(bp AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(bp AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(bp AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 's1' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(s1 AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(s1 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 's2' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(s2 AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(s2 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 's3' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(s3 AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(s3 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 'age' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(age AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(age AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(age AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(age AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 'sex' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(sex AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(sex AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(sex AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 'bmi' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(bmi AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(bmi AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 'bp' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(bp AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(bp AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(bp AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 's1' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(s1 AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(s1 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 's2' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(s2 AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(s2 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 's3' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(s3 AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(s3 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 'sex' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(sex AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(sex AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(sex AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(sex AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(sex AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 'bmi' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(bmi AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(bmi AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 'bp' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(bp AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(bp AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(bp AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 's1' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(s1 AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(s1 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 's2' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(s2 AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(s2 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 's3' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(s3 AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(s3 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 'bmi' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bmi AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bmi AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(bmi AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bmi AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 'bp' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(bp AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(bp AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(bp AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 's1' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(s1 AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(s1 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 's2' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(s2 AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(s2 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 's3' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(s3 AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(s3 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 'bp' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(bp AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(bp AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(bp AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(bp AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(bp AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 's1' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(s1 AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(s1 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 's2' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(s2 AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(s2 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 's3' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(s3 AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(s3 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 's1' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s1 AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s1 AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(s1 AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s1 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s1 AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 's2' AS column_a, 's2' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s2 AS DOUBLE), CAST(s2 AS DOUBLE)) / (stddev_pop(CAST(s2 AS DOUBLE)) * stddev_pop(CAST(s2 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE))) AND (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE)))
UNION ALL
SELECT 's2' AS column_a, 's3' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s2 AS DOUBLE), CAST(s3 AS DOUBLE)) / (stddev_pop(CAST(s2 AS DOUBLE)) * stddev_pop(CAST(s3 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE))) AND (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE)))
UNION ALL
SELECT 's2' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s2 AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(s2 AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 's2' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s2 AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(s2 AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 's2' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s2 AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(s2 AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 's2' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s2 AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(s2 AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 's2' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s2 AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(s2 AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 's2' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s2 AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s2 AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(s2 AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s2 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s2 AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 's3' AS column_a, 's3' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s3 AS DOUBLE), CAST(s3 AS DOUBLE)) / (stddev_pop(CAST(s3 AS DOUBLE)) * stddev_pop(CAST(s3 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE))) AND (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE)))
UNION ALL
SELECT 's3' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s3 AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(s3 AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 's3' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s3 AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(s3 AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 's3' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s3 AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(s3 AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 's3' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s3 AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(s3 AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 's3' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s3 AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(s3 AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 's3' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s3 AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s3 AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(s3 AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s3 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s3 AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 's4' AS column_a, 's4' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s4 AS DOUBLE), CAST(s4 AS DOUBLE)) / (stddev_pop(CAST(s4 AS DOUBLE)) * stddev_pop(CAST(s4 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE))) AND (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE)))
UNION ALL
SELECT 's4' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s4 AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(s4 AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 's4' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s4 AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(s4 AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 's4' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s4 AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(s4 AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 's4' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s4 AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(s4 AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 's4' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s4 AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s4 AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(s4 AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s4 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s4 AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 's5' AS column_a, 's5' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s5 AS DOUBLE), CAST(s5 AS DOUBLE)) / (stddev_pop(CAST(s5 AS DOUBLE)) * stddev_pop(CAST(s5 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE))) AND (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE)))
UNION ALL
SELECT 's5' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s5 AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(s5 AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 's5' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s5 AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(s5 AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 's5' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s5 AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(s5 AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 's5' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s5 AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s5 AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(s5 AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s5 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s5 AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 's6' AS column_a, 's6' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s6 AS DOUBLE), CAST(s6 AS DOUBLE)) / (stddev_pop(CAST(s6 AS DOUBLE)) * stddev_pop(CAST(s6 AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE))) AND (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE)))
UNION ALL
SELECT 's6' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s6 AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(s6 AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 's6' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s6 AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(s6 AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 's6' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(s6 AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(s6 AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(s6 AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(s6 AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(s6 AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'hba1c' AS column_a, 'hba1c' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(hba1c AS DOUBLE), CAST(hba1c AS DOUBLE)) / (stddev_pop(CAST(hba1c AS DOUBLE)) * stddev_pop(CAST(hba1c AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE))) AND (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE)))
UNION ALL
SELECT 'hba1c' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(hba1c AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(hba1c AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 'hba1c' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(hba1c AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(hba1c AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(hba1c AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(hba1c AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(hba1c AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'copay' AS column_a, 'copay' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(copay AS DOUBLE)) > 0 AND stddev_pop(CAST(copay AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(copay AS DOUBLE), CAST(copay AS DOUBLE)) / (stddev_pop(CAST(copay AS DOUBLE)) * stddev_pop(CAST(copay AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE))) AND (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE)))
UNION ALL
SELECT 'copay' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(copay AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(copay AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(copay AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(copay AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(copay AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'y' AS column_a, 'y' AS column_b, CAST(count(*) AS BIGINT) AS pair_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(CAST(y AS DOUBLE)) > 0 AND stddev_pop(CAST(y AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(CAST(y AS DOUBLE), CAST(y AS DOUBLE)) / (stddev_pop(CAST(y AS DOUBLE)) * stddev_pop(CAST(y AS DOUBLE))))) END AS correlation
FROM patients WHERE (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE))) AND (CAST(y AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(y AS DOUBLE)))
)
SELECT column_a, column_b, pair_rows, correlation FROM half
UNION ALL
SELECT column_b, column_a, pair_rows, correlation FROM half WHERE column_a <> column_b
