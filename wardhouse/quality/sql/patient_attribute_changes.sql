-- The attributes that differ from the patient's previous accepted row.
SELECT *
FROM patient_attribute_steps
WHERE old_value IS DISTINCT FROM new_value
