-- Encounter facts with and without the patient export of 2022-01-06, where they differ.
WITH remaining AS (FROM patients WHERE export_date != DATE '2022-01-06'),
before AS (
    SELECT encounter_id, date, start_date, city
    FROM gold_fact_encounter
    JOIN gold_dim_patient USING (dim_patient_key)
),
after AS (
    WITH patients AS (FROM remaining)
    SELECT encounter_id, date, start_date, city
    FROM {{gold_fact_encounter}}
    JOIN {{gold_dim_patient}} USING (dim_patient_key)
)
SELECT
    encounter_id,
    before.date AS old_date,
    after.date AS new_date,
    before.start_date AS old_patient_start_date,
    after.start_date AS new_patient_start_date,
    before.city AS old_city,
    after.city AS new_city
FROM before
FULL JOIN after USING (encounter_id)
WHERE (before.date, before.start_date) IS DISTINCT FROM (after.date, after.start_date)
