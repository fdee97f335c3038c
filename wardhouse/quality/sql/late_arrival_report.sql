-- Events that arrived at or after 01:00 on the day after they stopped.
SELECT
    source_table,
    stop_ts::DATE AS date,
    count(*) AS row_count,
    count(*) FILTER (received_at >= stop_ts::DATE + INTERVAL 25 HOUR) AS late_count,
    coalesce(sum(amount) FILTER (received_at >= stop_ts::DATE + INTERVAL 25 HOUR), 0)
        AS late_amount,
    max(received_at::DATE - stop_ts::DATE)::INT AS max_delay_days
FROM (
    SELECT 'encounters' AS source_table, stop_ts, received_at, total_claim_cost AS amount
    FROM encounters
    UNION ALL
    SELECT 'procedures', stop_ts, received_at, base_cost
    FROM procedures
)
WHERE stop_ts IS NOT NULL
GROUP BY ALL
