-- One row for each row of the thirteen tables, with its day and its money.
SELECT 'bronze_patients' AS table_name, export_date AS day, NULL::DECIMAL(38, 2) AS amount
FROM patients
UNION ALL SELECT 'bronze_payers', export_date, NULL FROM payers
UNION ALL SELECT 'bronze_encounters', load_date, total_claim_cost FROM encounter_day_slices
UNION ALL SELECT 'bronze_procedures', load_date, base_cost FROM procedure_day_slices
UNION ALL SELECT 'silver_patients', load_date, NULL FROM silver_patients
UNION ALL SELECT 'silver_payers', load_date, NULL FROM silver_payers
UNION ALL SELECT 'silver_encounters', load_date, claim_amount FROM silver_encounters
UNION ALL SELECT 'silver_procedures', load_date, base_cost_amount FROM silver_procedures
UNION ALL SELECT 'gold_dim_patient', start_date, NULL FROM gold_dim_patient
UNION ALL SELECT 'gold_dim_payer', start_date, NULL FROM gold_dim_payer
UNION ALL SELECT 'gold_fact_encounter', date, claim_amount FROM gold_fact_encounter
UNION ALL SELECT 'gold_fact_procedure', date, base_cost_amount FROM gold_fact_procedure
UNION ALL SELECT 'gold_daily_encounter', date, total_claim_amount FROM gold_daily_encounter
