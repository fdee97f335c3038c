-- The procedures that are kept.
SELECT
    date, encounter_id, code, dim_patient_key, patient_id, patient_start_date, description,
    reason_code, reason_description, start_time, stop_time, base_cost_amount,
    round((epoch_us(stop_time) - epoch_us(start_time)) / 60000000)::BIGINT AS duration_minute_num
FROM screened_procedures
WHERE reject_reason IS NULL
