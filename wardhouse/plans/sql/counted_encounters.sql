-- Each encounter fact with the number of its procedures that finished on the same day.
SELECT
    *,
    (
        SELECT count(*)
        FROM gold_fact_procedure p
        WHERE p.encounter_id = e.encounter_id AND p.date = e.date
    ) AS same_day_procedures
FROM gold_fact_encounter e
