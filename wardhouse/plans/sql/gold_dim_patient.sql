-- The patient dimension, its versions numbered by start date and id.
SELECT
    row_number() OVER (ORDER BY start_date, patient_id) AS dim_patient_key,
    * EXCLUDE (attributes)
FROM patient_versions
