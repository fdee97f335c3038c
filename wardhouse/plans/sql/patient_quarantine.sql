-- The patient export rows that are rejected.
SELECT load_date, * EXCLUDE (load_date, attributes)
FROM screened_patients
WHERE reject_reason IS NOT NULL
