-- Every patient export row, cleaned.
SELECT
    ltrim(regexp_replace(id, $disallowed, ''), ' ') AS patient_id,
    names[1] || names[2] AS patient_fullname,
    birthdate AS birth_date,
    deathdate AS death_date,
    coalesce(MAP {'M': 'MARRIED', 'S': 'SINGLE', 'D': 'DIVORCE'}[marital], '(unknown)')
        AS marital_status,
    ltrim(regexp_replace(race, $disallowed, ''), ' ') AS race,
    ltrim(regexp_replace(ethnicity, $disallowed, ''), ' ') AS ethnicity,
    coalesce(MAP {'F': 'FEMALE', 'M': 'MALE'}[gender], '(unknown)') AS gender,
    ltrim(regexp_replace(birthplace, $disallowed, ''), ' ') AS birth_place,
    ltrim(regexp_replace(address, $disallowed, ''), ' ') AS address,
    ltrim(regexp_replace(city, $disallowed, ''), ' ') AS city,
    ltrim(regexp_replace(state, $disallowed, ''), ' ') AS state,
    ltrim(regexp_replace(county, $disallowed, ''), ' ') AS county,
    ltrim(regexp_replace(zip, $disallowed, ''), ' ') AS zip,
    export_date AS load_date
FROM (
    SELECT
        *,
        [
            array_to_string([
                if(piece[1] BETWEEN 'a' AND 'z', upper(piece[1]) || piece[2:], piece)
                FOR piece IN regexp_extract_all(lower(part), '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+')
            ], '')
            FOR part IN [first_name, last_name]
        ] AS names
    FROM patients
)
