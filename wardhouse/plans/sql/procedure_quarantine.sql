-- The finished procedures that are rejected.
SELECT * EXCLUDE (dim_patient_key, patient_start_date)
FROM screened_procedures
WHERE reject_reason IS NOT NULL
