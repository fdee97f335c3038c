-- Nulls in the required columns of each silver table and day.
SELECT
    table_name,
    load_date,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) = count(value) AS passed
FROM (
    SELECT 'silver_patients' AS table_name, load_date, column_name, value
    FROM silver_patients UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (patient_id, patient_fullname)
    )
    UNION ALL
    SELECT 'silver_payers' AS table_name, load_date, column_name, value
    FROM silver_payers UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (payer_id, payer_name)
    )
    UNION ALL
    SELECT 'silver_encounters' AS table_name, load_date, column_name, value
    FROM silver_encounters UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (encounter_id, patient_id, payer_id, encounter_class)
    )
    UNION ALL
    SELECT 'silver_procedures' AS table_name, load_date, column_name, value
    FROM silver_procedures UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (patient_id, encounter_id, code)
    )
)
GROUP BY ALL
