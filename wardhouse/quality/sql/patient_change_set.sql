-- The newest export against the versions that were active before it.
WITH newest AS (SELECT max(export_date) AS day FROM patients),
offered AS (
    SELECT patient_id, load_date, max(attributes) FILTER (reject_reason IS NULL) AS attributes
    FROM screened_patients
    JOIN newest ON load_date = day
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
),
known AS (
    SELECT patient_id, start_date, attributes
    FROM patient_versions
    JOIN newest ON start_date < day AND coalesce(end_date >= day, true)
),
differing AS (
    SELECT a.patient_id, list(attribute ORDER BY attribute) AS names
    FROM (FROM patient_attribute_values JOIN offered USING (patient_id, load_date)) a
    JOIN (
        FROM patient_attribute_values JOIN known USING (patient_id) WHERE load_date = start_date
    ) b USING (patient_id, attribute)
    WHERE a.attributes != b.attributes AND coalesce(a.value, '') != coalesce(b.value, '')
    GROUP BY ALL
)
SELECT
    patient_id,
    CASE
        WHEN load_date IS NULL THEN 'absent'
        WHEN offered.attributes IS NULL THEN 'rejected'
        WHEN start_date IS NULL THEN 'new'
        WHEN offered.attributes != known.attributes THEN 'changed'
        ELSE 'unchanged'
    END AS action,
    start_date AS prior_start_date,
    coalesce(names, []) AS changed_columns
FROM offered
FULL JOIN known USING (patient_id)
LEFT JOIN differing USING (patient_id)
