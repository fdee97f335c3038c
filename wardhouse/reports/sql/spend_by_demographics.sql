-- Use and cost by age band, gender and race.
SELECT
    if(age_years >= 0, least(age_years // 10 * 10, 90), NULL) AS age_band,
    v.gender,
    v.race,
    count(*) AS encounter_count,
    count(DISTINCT f.patient_id) AS patient_count,
    sum(f.claim_amount) AS claim_amount,
    sum(f.patient_pay_amount) AS patient_pay_amount,
    avg(f.claim_amount) AS mean_claim
FROM gold_fact_encounter f
JOIN gold_dim_patient v USING (dim_patient_key)
JOIN encounter_star_view USING (encounter_id)
GROUP BY ALL
