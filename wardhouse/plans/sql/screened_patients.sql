-- Each day's distinct patient rows, their attributes as one text, and any reason to reject them.
SELECT
    *,
    array_to_string([coalesce(value, '') FOR value IN [
        patient_fullname, birth_date::VARCHAR, death_date::VARCHAR, marital_status, race,
        ethnicity, gender, birth_place, address, city, state, county, zip
    ]], '::') AS attributes,
    CASE
        WHEN patient_id IS NULL OR patient_fullname IS NULL THEN 'missing_value'
        WHEN count(patient_fullname) OVER (PARTITION BY patient_id, load_date) > 1 THEN 'conflict'
    END AS reject_reason
FROM (SELECT *, count(*) AS copies FROM silver_patients GROUP BY ALL)
