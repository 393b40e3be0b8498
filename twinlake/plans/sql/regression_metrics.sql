-- MAE, MSE and R squared of y against 150 + 10 (bmi - 26), rows with bmi present.
WITH scored AS (
  SELECT CAST(y AS DOUBLE) AS y, 150 + 10 * (bmi - 26) AS p FROM patients
  WHERE bmi IS NOT NULL AND NOT isnan(bmi)
),
agg AS (
  SELECT avg(abs(p - y)) AS mae, avg((p - y) * (p - y)) AS mse, var_pop(y) AS vy, max(abs(p - y)) AS emax FROM scored
)
SELECT 'mean_absolute_error' AS metric, mae AS value FROM agg
UNION ALL SELECT 'mean_squared_error', mse FROM agg
UNION ALL SELECT 'r2_score', CASE WHEN vy > 0 THEN 1 - mse / vy WHEN emax = 0 THEN 1.0 ELSE 0.0 END FROM agg
