-- Every subtotal of month, class and payer.
SELECT
    month,
    encounter_class,
    payer_id,
    count(*) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count,
    sum(claim_amount) AS claim_amount,
    sum(coverage_amount) AS coverage_amount,
    sum(patient_pay_amount) AS patient_pay_amount
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM gold_fact_encounter)
GROUP BY CUBE (month, encounter_class, payer_id)
HAVING count(*) > 0
