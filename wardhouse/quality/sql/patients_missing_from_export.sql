-- The exports that lie between two listings of a patient, or after the last.
WITH listings AS (
    SELECT
        patient_id,
        load_date AS last_seen,
        lead(load_date) OVER (PARTITION BY patient_id ORDER BY load_date) AS returned_on
    FROM (SELECT DISTINCT patient_id, load_date FROM silver_patients WHERE patient_id IS NOT NULL)
)
SELECT
    patient_id,
    min(export_date) AS missing_from,
    count(*)::INT AS missed_exports,
    last_seen,
    returned_on
FROM listings
JOIN (SELECT DISTINCT export_date FROM patients)
    ON export_date > last_seen AND coalesce(export_date < returned_on, true)
GROUP BY ALL
