-- One record per patient, over all their versions.
WITH visits AS (
    SELECT
        patient_id,
        count(*) AS visits,
        min(date) AS first_date,
        max(date) AS last_date,
        sum(claim_amount) AS claims,
        sum(patient_pay_amount) AS pay,
        first(payer_id ORDER BY with_payer DESC, payer_id) AS main_payer_id
    FROM (
        SELECT *, count(*) OVER (PARTITION BY patient_id, payer_id) AS with_payer
        FROM gold_fact_encounter
    )
    GROUP BY patient_id
),
performed AS (
    SELECT patient_id, count(*) AS performed, sum(base_cost_amount) AS costs
    FROM gold_fact_procedure
    GROUP BY patient_id
)
SELECT
    patient_id,
    patient_fullname,
    city,
    count(*) OVER (PARTITION BY patient_id) AS version_count,
    coalesce(visits, 0) AS encounter_count,
    first_date,
    last_date,
    coalesce(claims, 0) AS claim_amount,
    coalesce(pay, 0) AS patient_pay_amount,
    main_payer_id,
    coalesce(performed, 0) AS procedure_count,
    coalesce(costs, 0) AS procedure_cost
FROM gold_dim_patient
LEFT JOIN visits USING (patient_id)
LEFT JOIN performed USING (patient_id)
QUALIFY is_active
