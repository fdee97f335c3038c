-- The thirteen tables of a warehouse.
SELECT unnest([
    'bronze_patients', 'bronze_payers', 'bronze_encounters', 'bronze_procedures',
    'silver_patients', 'silver_payers', 'silver_encounters', 'silver_procedures',
    'gold_dim_patient', 'gold_dim_payer',
    'gold_fact_encounter', 'gold_fact_procedure', 'gold_daily_encounter'
]) AS table_name
