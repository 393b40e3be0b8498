-- Missing values per column of patients: NULL, or blank text.
SELECT column_name, CAST(sum(m) AS BIGINT) AS missing_count
FROM (SELECT CAST(record_id IS NULL AS INTEGER) AS record_id, CAST(age IS NULL AS INTEGER) AS age, CAST(sex IS NULL AS INTEGER) AS sex, CAST(bmi IS NULL AS INTEGER) AS bmi, CAST(bp IS NULL AS INTEGER) AS bp, CAST(s1 IS NULL AS INTEGER) AS s1, CAST(s2 IS NULL AS INTEGER) AS s2, CAST(s3 IS NULL AS INTEGER) AS s3, CAST(s4 IS NULL AS INTEGER) AS s4, CAST(s5 IS NULL AS INTEGER) AS s5, CAST(s6 IS NULL AS INTEGER) AS s6, CAST(hba1c IS NULL AS INTEGER) AS hba1c, CAST(copay IS NULL AS INTEGER) AS copay, CAST(smoker IS NULL AS INTEGER) AS smoker, CAST((clinic_code IS NULL OR trim(clinic_code, ' ') = '') AS INTEGER) AS clinic_code, CAST(visit_ts IS NULL AS INTEGER) AS visit_ts, CAST(enrolled_on IS NULL AS INTEGER) AS enrolled_on, CAST(tags IS NULL AS INTEGER) AS tags, CAST((notes IS NULL OR trim(notes, ' ') = '') AS INTEGER) AS notes, CAST((risk_band IS NULL OR trim(risk_band, ' ') = '') AS INTEGER) AS risk_band, CAST(y IS NULL AS INTEGER) AS y FROM patients)
UNPIVOT INCLUDE NULLS (m FOR column_name IN (record_id, age, sex, bmi, bp, s1, s2, s3, s4, s5, s6, hba1c, copay, smoker, clinic_code, visit_ts, enrolled_on, tags, notes, risk_band, y))
GROUP BY column_name
