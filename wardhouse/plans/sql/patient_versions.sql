-- The accepted rows that differ from the patient's previous one, each valid until the next.
SELECT
    * EXCLUDE (load_date, copies, reject_reason),
    load_date AS start_date,
    lead(load_date) OVER (PARTITION BY patient_id ORDER BY load_date) AS end_date,
    end_date IS NULL AS is_active
FROM (
    SELECT *
    FROM screened_patients
    WHERE reject_reason IS NULL
    QUALIFY lag(attributes) OVER (PARTITION BY patient_id ORDER BY load_date)
        IS DISTINCT FROM attributes
)
