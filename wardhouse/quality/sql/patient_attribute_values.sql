-- Each attribute of each accepted patient row, as text.
SELECT patient_id, load_date, attribute, value
FROM (
    SELECT * REPLACE (birth_date::VARCHAR AS birth_date, death_date::VARCHAR AS death_date)
    FROM screened_patients
    WHERE reject_reason IS NULL
)
UNPIVOT INCLUDE NULLS (value FOR attribute IN (
    patient_fullname, birth_date, death_date, marital_status, race, ethnicity, gender, birth_place,
    address, city, state, county, zip
))
