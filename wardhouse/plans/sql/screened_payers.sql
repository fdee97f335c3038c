-- Each day's distinct payer rows, their attributes as one text, and any reason to reject them.
SELECT
    *,
    array_to_string([coalesce(value, '') FOR value IN [
        payer_name, address, city, zip
    ]], '::') AS attributes,
    CASE
        WHEN payer_id IS NULL OR payer_name IS NULL THEN 'missing_value'
        WHEN count(payer_name) OVER (PARTITION BY payer_id, load_date) > 1 THEN 'conflict'
    END AS reject_reason
FROM (SELECT *, count(*) AS copies FROM silver_payers GROUP BY ALL)
