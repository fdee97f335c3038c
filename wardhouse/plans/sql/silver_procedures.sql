-- Each day's procedures, cleaned.
SELECT
    start_ts AS start_time,
    stop_ts AS stop_time,
    ltrim(regexp_replace(patient, $disallowed, ''), ' ') AS patient_id,
    ltrim(regexp_replace(encounter, $disallowed, ''), ' ') AS encounter_id,
    code,
    ltrim(regexp_replace(description, $disallowed, ''), ' ') AS description,
    base_cost AS base_cost_amount,
    reasoncode AS reason_code,
    ltrim(regexp_replace(reasondescription, $disallowed, ''), ' ') AS reason_description,
    load_date
FROM procedure_day_slices
