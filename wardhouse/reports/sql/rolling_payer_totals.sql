-- A gap-free daily series per payer, with trailing seven-day totals.
WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM gold_daily_encounter
),
series AS (
    SELECT
        payer_id,
        date AS day,
        coalesce(sum(total_encounter_num), 0)::BIGINT AS encounter_count,
        coalesce(sum(total_procedure_num), 0)::BIGINT AS procedure_count,
        coalesce(sum(total_claim_amount), 0) AS claim_amount
    FROM (SELECT DISTINCT payer_id FROM gold_daily_encounter)
    JOIN days ON true
    LEFT JOIN gold_daily_encounter USING (payer_id, date)
    GROUP BY ALL
),
weekly AS (
    SELECT
        *,
        (sum(encounter_count) OVER week)::BIGINT AS encounters_7d,
        sum(claim_amount) OVER week AS claim_7d
    FROM series
    WINDOW week AS (PARTITION BY payer_id ORDER BY day ROWS 6 PRECEDING)
)
SELECT *, claim_7d - lag(claim_7d, 7) OVER (PARTITION BY payer_id ORDER BY day) AS claim_7d_change
FROM weekly
