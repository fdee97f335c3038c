-- Thirty-day windows, each opened by the patient's first encounter after the one before.
WITH RECURSIVE openings (patient_id, window_no, window_start) AS (
    SELECT patient_id, 1, min(date) FROM gold_fact_encounter GROUP BY patient_id
    UNION ALL
    SELECT patient_id, window_no + 1, min(date)
    FROM openings
    JOIN gold_fact_encounter USING (patient_id)
    WHERE date > window_start + 29
    GROUP BY patient_id, window_no
)
SELECT
    patient_id,
    window_no,
    window_start,
    window_start + 29 AS window_end,
    count(*) AS encounter_count,
    sum(coalesce(claim_amount, 0)) AS claim_amount,
    sum(coalesce(patient_pay_amount, 0)) AS patient_pay_amount
FROM openings
JOIN gold_fact_encounter USING (patient_id)
WHERE date BETWEEN window_start AND window_start + 29
GROUP BY ALL
