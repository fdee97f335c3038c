-- The encounters that are kept.
SELECT
    date, encounter_id, dim_patient_key, dim_payer_key, patient_id, payer_id, patient_start_date,
    payer_start_date, encounter_class, code, description, reason_code, reason_description,
    start_time, stop_time, base_cost_amount, claim_amount, coverage_amount,
    (claim_amount::DECIMAL(19, 2) - coverage_amount)::DECIMAL(19, 2) AS patient_pay_amount,
    ((epoch_us(stop_time) - epoch_us(start_time)) // 86400000000)::INTEGER AS length_of_stay_num
FROM screened_encounters
WHERE reject_reason IS NULL
