-- Each month's ten costliest procedure codes.
WITH described AS (
    SELECT
        *,
        date_trunc('month', date)::DATE AS month,
        count(description) OVER (PARTITION BY month, code, description) AS uses
    FROM gold_fact_procedure
),
codes AS (
    SELECT
        month,
        code,
        first(description ORDER BY uses DESC, description) AS description,
        sum(coalesce(base_cost_amount, 0)) AS total_cost,
        count(*) AS procedure_count,
        count(DISTINCT patient_id) AS patient_count,
        avg(duration_minute_num) FILTER (duration_minute_num >= 0) AS mean_minutes
    FROM described
    GROUP BY month, code
)
SELECT
    month,
    code,
    row_number() OVER (PARTITION BY month ORDER BY total_cost DESC, code)::INT AS cost_rank,
    * EXCLUDE (month, code)
FROM codes
QUALIFY cost_rank <= 10
