-- The distinct finished procedures, with their patient version and any reason to reject them.
WITH due AS (
    SELECT load_date AS date, * EXCLUDE (load_date), count(*) AS copies
    FROM silver_procedures
    WHERE stop_time::DATE = load_date
    GROUP BY ALL
),
checked AS (
    SELECT
        due.*,
        dim_patient_key,
        p.start_date AS patient_start_date,
        CASE
            WHEN encounter_id || due.patient_id || code IS NULL THEN 'missing_value'
            WHEN dim_patient_key IS NULL THEN 'unknown_patient'
        END AS flaw
    FROM due
    ASOF LEFT JOIN gold_dim_patient p ON due.patient_id = p.patient_id AND date >= p.start_date
),
compared AS (
    SELECT * REPLACE (
        coalesce(flaw, if(count(*) OVER same_day > 1, 'conflict', NULL)) AS flaw
    )
    FROM checked
    WINDOW same_day AS (PARTITION BY encounter_id, code, date, flaw)
)
SELECT
    * EXCLUDE (flaw),
    coalesce(flaw, if(date > min(date) OVER same_key, 'already_loaded', NULL)) AS reject_reason
FROM compared
WINDOW same_key AS (PARTITION BY encounter_id, code, flaw)
