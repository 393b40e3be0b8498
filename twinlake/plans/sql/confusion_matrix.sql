-- Rows per (actual, predicted) class pair of risk_band against a rule on y, zero cells included.
WITH scored AS (
  SELECT risk_band AS actual, CASE WHEN y < 100 THEN 'low' WHEN y < 200 THEN 'medium' ELSE 'high' END AS predicted
  FROM patients WHERE risk_band IS NOT NULL
),
classes AS (SELECT actual AS c FROM scored UNION SELECT predicted FROM scored)
SELECT a.c AS actual, b.c AS predicted,
       CAST((SELECT count(*) FROM scored s WHERE s.actual = a.c AND s.predicted = b.c) AS BIGINT) AS count
FROM classes a, classes b
