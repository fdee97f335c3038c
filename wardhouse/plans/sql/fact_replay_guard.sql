-- The rows of the facts and the aggregate on each day that encounters arrived on.
WITH days AS (
    SELECT
        unnest(
            generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY)
        )::DATE AS day
    FROM encounters
)
SELECT table_name, day, count(s.day) AS stored_rows, count(s.day) > 0 AS refused
FROM (
    SELECT
        unnest(['gold_fact_encounter', 'gold_fact_procedure', 'gold_daily_encounter'])
            AS table_name,
        day
    FROM days
)
LEFT JOIN stored_rows s USING (table_name, day)
GROUP BY ALL
