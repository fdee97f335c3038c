-- A new episode opens more than 24 hours after everything before it has stopped.
WITH flagged AS (
    SELECT
        *,
        coalesce(start_time > max(stop_time) OVER earlier + INTERVAL 24 HOUR, true) AS opens
    FROM gold_fact_encounter
    WHERE start_time <= stop_time
    WINDOW earlier AS (
        PARTITION BY patient_id ORDER BY start_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    patient_id,
    min(start_time) AS episode_start,
    max(stop_time) AS episode_stop,
    count(*) AS encounter_count,
    count(DISTINCT payer_id) AS payer_count,
    sum(coalesce(claim_amount, 0)) AS claim_amount,
    bool_or(encounter_class = 'INPATIENT') AS has_inpatient
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY start_time) AS episode
    FROM flagged
)
GROUP BY patient_id, episode
