-- The versions valid on each day, by county.
SELECT
    day,
    state,
    county,
    count(*) AS patient_count,
    count(*) FILTER (coalesce(death_date > day, true)) AS living_count,
    count(*) FILTER (start_date = day) AS new_version_count
FROM export_calendar
JOIN gold_dim_patient ON start_date <= day AND coalesce(end_date > day, true)
WHERE dimension = 'patient'
GROUP BY ALL
