-- The payer dimension, its versions numbered by start date and id.
SELECT
    row_number() OVER (ORDER BY start_date, payer_id) AS dim_payer_key,
    * EXCLUDE (attributes)
FROM payer_versions
