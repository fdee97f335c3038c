-- Counts and money per day, patient version and payer version.
SELECT
    date, dim_patient_key, dim_payer_key, patient_id, payer_id,
    count(*) AS total_encounter_num,
    sum(same_day_procedures)::BIGINT AS total_procedure_num,
    total_procedure_num AS total_diagnosis_num,
    sum(claim_amount) AS total_claim_amount,
    sum(coverage_amount) AS total_coverage_amount,
    sum(patient_pay_amount) AS total_patient_pay_amount
FROM counted_encounters
GROUP BY date, dim_patient_key, dim_payer_key, patient_id, payer_id
