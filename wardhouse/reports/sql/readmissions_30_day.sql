-- Each inpatient stay with the first one that starts within 720 hours after it.
WITH stays AS (
    SELECT * FROM gold_fact_encounter WHERE encounter_class = 'INPATIENT' AND start_time < stop_time
)
SELECT
    s.encounter_id,
    s.patient_id,
    s.date,
    later.encounter_id IS NOT NULL AS readmitted,
    later.encounter_id AS readmission_id,
    ((epoch_us(later.start_time) - epoch_us(s.stop_time)) // 3600000000)::INT AS gap_hours
FROM stays s
LEFT JOIN stays later
    ON later.patient_id = s.patient_id
    AND later.start_time > s.stop_time
    AND later.start_time <= s.stop_time + INTERVAL 720 HOUR
QUALIFY 1 = row_number() OVER (
    PARTITION BY s.encounter_id ORDER BY later.start_time, later.encounter_id
)
