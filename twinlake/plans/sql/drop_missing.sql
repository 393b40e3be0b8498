-- Patients rows whose clinic_code is present.
SELECT * FROM patients WHERE clinic_code IS NOT NULL AND trim(clinic_code, ' ') <> ''
