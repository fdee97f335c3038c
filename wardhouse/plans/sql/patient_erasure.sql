-- What each table loses if the patients who left the exports for good are erased.
WITH erased AS (SELECT DISTINCT patient_id FROM patients_missing_from_export WHERE returned_on IS NULL),
owned AS (
    SELECT unnest(['bronze_patients', 'silver_patients']) AS table_name,
        load_date AS day, NULL::DECIMAL(38, 2) AS amount, patient_id
    FROM silver_patients
    UNION ALL SELECT unnest(['bronze_payers', 'silver_payers']), load_date, NULL, NULL
    FROM silver_payers
    UNION ALL SELECT unnest(['bronze_encounters', 'silver_encounters']), load_date, claim_amount, patient_id
    FROM silver_encounters
    UNION ALL SELECT unnest(['bronze_procedures', 'silver_procedures']), load_date, base_cost_amount, patient_id
    FROM silver_procedures
    UNION ALL SELECT 'gold_dim_patient', start_date, NULL, patient_id FROM gold_dim_patient
    UNION ALL SELECT 'gold_dim_payer', start_date, NULL, NULL FROM gold_dim_payer
    UNION ALL SELECT 'gold_fact_encounter', date, claim_amount, patient_id FROM gold_fact_encounter
    UNION ALL SELECT 'gold_fact_procedure', date, base_cost_amount, patient_id FROM gold_fact_procedure
    UNION ALL SELECT 'gold_daily_encounter', date, total_claim_amount, patient_id FROM gold_daily_encounter
)
SELECT
    table_name,
    day,
    count(erased.patient_id) AS removed_rows,
    count(*) - removed_rows AS row_count,
    sum(amount) FILTER (erased.patient_id IS NULL) AS amount
FROM owned
LEFT JOIN erased ON owned.patient_id = erased.patient_id
GROUP BY table_name, day
