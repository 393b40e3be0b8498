-- Exact distinct present values per column of claims.
SELECT column_name, CAST(count(DISTINCT v) AS BIGINT) AS distinct_count
FROM (SELECT CAST(claim_id AS VARCHAR) AS claim_id, CAST(patient_id AS VARCHAR) AS patient_id, CAST(length_of_stay AS VARCHAR) AS length_of_stay, CAST(amount_billed AS VARCHAR) AS amount_billed, CAST(amount_paid + 0.0 AS VARCHAR) AS amount_paid, CASE WHEN trim(provider_code, ' ') = '' THEN NULL ELSE provider_code END AS provider_code, CASE WHEN trim(member_name, ' ') = '' THEN NULL ELSE member_name END AS member_name, CASE WHEN trim(member_email, ' ') = '' THEN NULL ELSE member_email END AS member_email, CASE WHEN trim(diagnosis_code, ' ') = '' THEN NULL ELSE diagnosis_code END AS diagnosis_code, CASE WHEN trim(currency, ' ') = '' THEN NULL ELSE currency END AS currency, CASE WHEN trim(status, ' ') = '' THEN NULL ELSE status END AS status, CASE WHEN trim(notes, ' ') = '' THEN NULL ELSE notes END AS notes, CAST(epoch_us(service_ts) AS VARCHAR) AS service_ts, CAST(epoch_us(received_ts) AS VARCHAR) AS received_ts, CAST(is_emergency AS VARCHAR) AS is_emergency FROM claims)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (claim_id, patient_id, length_of_stay, amount_billed, amount_paid, provider_code, member_name, member_email, diagnosis_code, currency, status, notes, service_ts, received_ts, is_emergency))
GROUP BY column_name
