-- Encounters rejected only because their patient was registered later.
SELECT
    encounter_id, date, patient_id, q.payer_id, claim_amount, patient_start_date,
    (patient_start_date - date)::INT AS days_early
FROM encounter_quarantine q
JOIN (
    SELECT patient_id, min(start_date) AS patient_start_date FROM gold_dim_patient GROUP BY ALL
) USING (patient_id)
JOIN gold_dim_payer y
    ON y.payer_id = q.payer_id AND y.start_date <= date AND coalesce(y.end_date > date, true)
ANTI JOIN gold_fact_encounter USING (encounter_id)
WHERE reject_reason = 'unknown_patient'
QUALIFY count(*) OVER (PARTITION BY encounter_id) = 1
