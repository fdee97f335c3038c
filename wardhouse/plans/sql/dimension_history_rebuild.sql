-- Each version with its number and its change hash.
SELECT
    * EXCLUDE (attributes),
    row_number() OVER (PARTITION BY dimension, natural_id ORDER BY start_date)::INT AS version_no,
    md5(natural_id || '::' || attributes) AS row_hash
FROM all_versions
