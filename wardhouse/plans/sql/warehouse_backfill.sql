-- What each table holds on each day of the range that is caught up.
SELECT table_name, day, count(s.day) AS row_count, sum(amount) AS amount
FROM (
    SELECT
        table_name,
        unnest(generate_series(DATE '2022-01-13', DATE '2022-03-31', INTERVAL 1 DAY))::DATE AS day
    FROM table_names
)
LEFT JOIN stored_rows s USING (table_name, day)
GROUP BY ALL
