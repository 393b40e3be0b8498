-- Mode of every string column of claims.
WITH str AS (
  SELECT column_name, CASE WHEN s IS NULL OR trim(s, ' ') = '' THEN NULL ELSE s END AS v
  FROM (SELECT provider_code, member_name, member_email, diagnosis_code, currency, status, notes FROM claims)
  UNPIVOT INCLUDE NULLS (s FOR column_name IN (provider_code, member_name, member_email, diagnosis_code, currency, status, notes))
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
)
SELECT s.column_name, m.mode_value, CAST(coalesce(m.mode_count, 0) AS BIGINT) AS mode_count
FROM str_stats s LEFT JOIN str_mode m USING (column_name)
