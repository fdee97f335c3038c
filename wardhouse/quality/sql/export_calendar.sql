-- Every day from each registry's first export to its last.
SELECT
    dimension,
    unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE AS day
FROM (
    SELECT 'patient' AS dimension, export_date FROM patients
    UNION ALL
    SELECT 'payer', export_date FROM payers
)
GROUP BY dimension
