-- Each day's encounters, cleaned.
SELECT
    ltrim(regexp_replace(id, $disallowed, ''), ' ') AS encounter_id,
    start_ts AS start_time,
    stop_ts AS stop_time,
    ltrim(regexp_replace(patient, $disallowed, ''), ' ') AS patient_id,
    ltrim(regexp_replace(payer, $disallowed, ''), ' ') AS payer_id,
    upper(encounterclass) AS encounter_class,
    code,
    ltrim(regexp_replace(description, $disallowed, ''), ' ') AS description,
    base_encounter_cost AS base_cost_amount,
    total_claim_cost AS claim_amount,
    payer_coverage AS coverage_amount,
    reasoncode AS reason_code,
    ltrim(regexp_replace(reasondescription, $disallowed, ''), ' ') AS reason_description,
    load_date
FROM encounter_day_slices
