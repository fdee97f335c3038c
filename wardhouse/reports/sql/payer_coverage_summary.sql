-- Money per payer and month, under the payer's current name.
SELECT
    payer_id,
    date_trunc('month', date)::DATE AS month,
    payer_name,
    count(*) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count,
    count(*) FILTER (coverage_amount = 0) AS uncovered_count,
    sum(claim_amount) AS claim_amount,
    sum(coverage_amount) AS coverage_amount,
    sum(patient_pay_amount) AS patient_pay_amount,
    sum(coverage_amount)::DOUBLE / nullif(sum(claim_amount), 0)::DOUBLE AS coverage_ratio
FROM gold_fact_encounter
JOIN gold_dim_payer USING (payer_id)
WHERE is_active
GROUP BY ALL
