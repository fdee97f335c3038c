-- Codes that share at least five encounters.
WITH performed AS (
    SELECT encounter_id, code, count(*) OVER (PARTITION BY code) AS uses FROM gold_fact_procedure
)
SELECT
    a.code AS code_a,
    b.code AS code_b,
    count(*) AS pair_count,
    a.uses AS count_a,
    b.uses AS count_b,
    count(*) * (SELECT count(DISTINCT encounter_id) FROM performed) / (a.uses * b.uses) AS lift
FROM performed a
JOIN performed b ON a.encounter_id = b.encounter_id AND a.code < b.code
GROUP BY a.code, b.code, a.uses, b.uses
HAVING count(*) >= 5
