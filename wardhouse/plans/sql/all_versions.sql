-- The versions of both dimensions.
SELECT 'patient' AS dimension, patient_id AS natural_id, start_date, end_date, is_active, attributes
FROM patient_versions
UNION ALL
SELECT 'payer', payer_id, start_date, end_date, is_active, attributes
FROM payer_versions
