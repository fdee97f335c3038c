-- Each attribute beside its value in the patient's previous accepted row.
SELECT
    patient_id,
    load_date,
    attribute,
    lag(load_date) OVER exports AS previous_date,
    lag(value) OVER exports AS old_value,
    value AS new_value
FROM patient_attribute_values
WINDOW exports AS (PARTITION BY patient_id, attribute ORDER BY load_date)
QUALIFY previous_date IS NOT NULL
