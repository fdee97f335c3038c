-- Each patient's pay for the year so far.
SELECT
    encounter_id, patient_id, date, patient_pay_amount,
    row_number() OVER visits AS visit_no,
    sum(coalesce(patient_pay_amount, 0)) OVER visits AS running_pay_amount,
    (date - lag(date) OVER visits)::INT AS days_since_previous
FROM gold_fact_encounter
WINDOW visits AS (PARTITION BY patient_id, year(date) ORDER BY stop_time, encounter_id)
