-- Encounters in progress on each day. The peak is reached when one of them enters the day.
WITH present AS (
    SELECT *, greatest(start_time, day::TIMESTAMP) AS entered
    FROM (
        SELECT
            encounter_class,
            start_time,
            stop_time,
            unnest(range(start_time::DATE::TIMESTAMP, stop_time, INTERVAL 1 DAY))::DATE AS day
        FROM gold_fact_encounter
        WHERE start_time < stop_time
    )
),
levels AS (
    SELECT encounter_class, day, count(*) AS level
    FROM (SELECT DISTINCT encounter_class, day, entered AS moment FROM present)
    JOIN present USING (encounter_class, day)
    WHERE start_time <= moment AND moment < stop_time
    GROUP BY encounter_class, day, moment
)
SELECT
    encounter_class,
    day,
    count(*) AS present_count,
    count(*) FILTER (start_time::DATE = day) AS started_count,
    count(*) FILTER (entered = day::TIMESTAMP) AS midnight_count,
    peak_count
FROM present
JOIN (SELECT encounter_class, day, max(level) AS peak_count FROM levels GROUP BY ALL)
    USING (encounter_class, day)
GROUP BY ALL
