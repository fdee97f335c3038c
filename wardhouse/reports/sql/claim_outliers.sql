-- Claims more than three interquartile ranges above the upper quartile of their peers.
WITH peers AS (
    SELECT
        encounter_class,
        code,
        count(*) AS peer_count,
        list(claim_amount ORDER BY claim_amount)[(count(*) + 3) // 4] AS q1,
        list(claim_amount ORDER BY claim_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM gold_fact_encounter
    WHERE claim_amount IS NOT NULL
    GROUP BY encounter_class, code
)
SELECT encounter_id, f.encounter_class, f.code, claim_amount, peer_count, q1, q3
FROM gold_fact_encounter f
JOIN peers p ON p.encounter_class = f.encounter_class AND p.code IS NOT DISTINCT FROM f.code
WHERE claim_amount > q3 + 3 * (q3::DECIMAL(24, 2) - q1)
