-- Keys that several silver rows hold.
SELECT
    table_name,
    natural_id,
    qualifier,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows,
    count(DISTINCT day) AS day_count,
    min(day) AS first_date
FROM (
    SELECT 'silver_patients', patient_id, load_date::VARCHAR, load_date, copies
    FROM screened_patients
    UNION ALL
    SELECT 'silver_payers', payer_id, load_date::VARCHAR, load_date, copies FROM screened_payers
    UNION ALL
    SELECT 'silver_encounters', encounter_id, '', date, copies FROM screened_encounters
    UNION ALL
    SELECT 'silver_procedures', encounter_id, code, date, copies FROM screened_procedures
) AS variants (table_name, natural_id, qualifier, day, copies)
WHERE natural_id IS NOT NULL AND qualifier IS NOT NULL
GROUP BY ALL
HAVING sum(copies) > 1
