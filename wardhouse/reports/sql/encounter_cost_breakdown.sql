-- Each claim as base fee, procedures and the rest.
SELECT
    encounter_id,
    e.date,
    claim_amount,
    e.base_cost_amount,
    count(p.code) AS procedure_count,
    coalesce(sum(p.base_cost_amount), 0) AS procedure_cost,
    coalesce(sum(duration_minute_num), 0)::BIGINT AS procedure_minutes,
    first(p.code ORDER BY p.base_cost_amount DESC, p.code) FILTER (p.base_cost_amount IS NOT NULL)
        AS costliest_code,
    claim_amount - (e.base_cost_amount + procedure_cost) AS unexplained_amount
FROM gold_fact_encounter e
LEFT JOIN gold_fact_procedure p USING (encounter_id)
GROUP BY encounter_id, e.date, claim_amount, e.base_cost_amount
