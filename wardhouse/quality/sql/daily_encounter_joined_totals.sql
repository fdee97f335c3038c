-- Daily money with each encounter repeated for every same-day procedure.
SELECT
    date, patient_id, payer_id,
    sum(claim_amount * greatest(same_day_procedures, 1)) AS joined_claim_amount,
    sum(coverage_amount * greatest(same_day_procedures, 1)) AS joined_coverage_amount,
    sum(patient_pay_amount * greatest(same_day_procedures, 1)) AS joined_patient_pay_amount,
    sum(claim_amount) AS total_claim_amount,
    joined_claim_amount - total_claim_amount AS excess_claim_amount
FROM counted_encounters
GROUP BY date, patient_id, payer_id
