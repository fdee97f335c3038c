-- The finished encounters that are rejected.
SELECT * EXCLUDE (dim_patient_key, dim_payer_key, patient_start_date, payer_start_date)
FROM screened_encounters
WHERE reject_reason IS NOT NULL
