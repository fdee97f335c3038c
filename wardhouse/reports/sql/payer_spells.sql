-- Runs of a patient's encounters with one payer.
WITH compared AS (
    SELECT *, lag(payer_id) OVER visits AS previous
    FROM gold_fact_encounter
    WINDOW visits AS (PARTITION BY patient_id ORDER BY stop_time, encounter_id)
),
numbered AS (
    SELECT *, count(*) FILTER (previous IS DISTINCT FROM payer_id) OVER visits AS spell_no
    FROM compared
    WINDOW visits AS (PARTITION BY patient_id ORDER BY stop_time, encounter_id)
)
SELECT
    patient_id,
    spell_no,
    payer_id,
    lag(payer_id) OVER (PARTITION BY patient_id ORDER BY spell_no) AS previous_payer_id,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS encounter_count,
    sum(coalesce(claim_amount, 0)) AS claim_amount
FROM numbered
GROUP BY patient_id, spell_no, payer_id
