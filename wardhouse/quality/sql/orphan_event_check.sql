-- Ids that finished events use on days without a version.
SELECT
    table_name,
    dimension,
    natural_id,
    sum(copies)::BIGINT AS row_count,
    min(date) AS first_date,
    max(date) AS last_date,
    min(known_from) AS known_from
FROM (
    SELECT 'silver_encounters', 'patient', patient_id, dim_patient_key, date, copies
    FROM screened_encounters
    UNION ALL
    SELECT 'silver_encounters', 'payer', payer_id, dim_payer_key, date, copies
    FROM screened_encounters
    UNION ALL
    SELECT 'silver_procedures', 'patient', patient_id, dim_patient_key, date, copies
    FROM screened_procedures
) AS lookups (table_name, dimension, natural_id, found, date, copies)
LEFT JOIN (
    SELECT dimension, natural_id, min(start_date) AS known_from FROM all_versions GROUP BY ALL
) USING (dimension, natural_id)
WHERE natural_id IS NOT NULL AND found IS NULL
GROUP BY ALL
