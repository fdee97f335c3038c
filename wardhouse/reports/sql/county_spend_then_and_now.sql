-- Claims by the county of the version a fact points to, and by that of the active version.
WITH placed AS (
    SELECT
        f.patient_id,
        coalesce(claim_amount, 0) AS claim,
        [past.state, past.county] AS place_then,
        [today.state, today.county] AS place_now
    FROM gold_fact_encounter f
    JOIN gold_dim_patient past USING (dim_patient_key)
    JOIN gold_dim_patient today ON today.patient_id = f.patient_id AND today.is_active
)
SELECT
    place[1] AS state,
    place[2] AS county,
    count(*) FILTER (is_then) AS encounters_then,
    sum(if(is_then, claim, 0)) AS claim_then,
    count(*) FILTER (NOT is_then) AS encounters_now,
    sum(if(is_then, 0, claim)) AS claim_now,
    count(DISTINCT patient_id) FILTER (place IS DISTINCT FROM place_now) AS moved_out_patients
FROM (
    SELECT *, place_then AS place, true AS is_then FROM placed
    UNION ALL
    SELECT *, place_now, false FROM placed
)
GROUP BY ALL
