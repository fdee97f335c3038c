-- Procedure facts without an encounter fact of the same day.
SELECT
    p.encounter_id,
    p.code,
    p.date,
    p.base_cost_amount,
    CASE
        WHEN e.date IS NOT NULL THEN 'other_day'
        WHEN p.encounter_id IN (
            SELECT encounter_id FROM silver_encounters WHERE stop_time IS NOT NULL
        ) THEN 'rejected'
        WHEN p.encounter_id IN (SELECT encounter_id FROM silver_encounters) THEN 'open'
        ELSE 'unknown'
    END AS cause,
    e.date AS encounter_date
FROM gold_fact_procedure p
LEFT JOIN gold_fact_encounter e USING (encounter_id)
WHERE e.date IS NULL OR e.date != p.date
