-- Accuracy and support-weighted precision, recall and F1 of risk_band against a rule on y;
-- a class that is never predicted has precision 1.
WITH scored AS (
  SELECT risk_band AS label, CASE WHEN y < 100 THEN 'low' WHEN y < 200 THEN 'medium' ELSE 'high' END AS prediction
  FROM patients WHERE risk_band IS NOT NULL
),
classes AS (SELECT label AS c FROM scored UNION SELECT prediction FROM scored),
per AS (
  SELECT c,
         (SELECT count(*) FROM scored WHERE label = c) AS support,
         (SELECT count(*) FROM scored WHERE label = c AND prediction = c) AS correct,
         (SELECT count(*) FROM scored WHERE prediction = c) AS predicted
  FROM classes
),
pr AS (
  SELECT support, correct,
         CASE WHEN predicted = 0 THEN 1.0 ELSE correct / predicted END AS p,
         CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS r
  FROM per
),
agg AS (
  SELECT sum(support) AS n, sum(correct) AS ok, sum(support * p) AS wp, sum(support * r) AS wr,
         sum(support * CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END) AS wf
  FROM pr
)
SELECT 'accuracy' AS metric, CAST(ok AS DOUBLE) / n AS value FROM agg
UNION ALL SELECT 'precision', wp / n FROM agg
UNION ALL SELECT 'recall', wr / n FROM agg
UNION ALL SELECT 'f1_score', wf / n FROM agg
