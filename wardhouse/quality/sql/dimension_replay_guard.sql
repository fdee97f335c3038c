-- The versions active after each day, and the latest start among them.
SELECT
    c.dimension,
    day,
    count(start_date) AS active_count,
    max(start_date) AS high_water_date,
    coalesce(max(start_date) >= day, false) AS refused
FROM export_calendar c
LEFT JOIN all_versions v
    ON v.dimension = c.dimension AND start_date <= day AND coalesce(end_date > day, true)
GROUP BY c.dimension, day
