-- The length of encounters by class and reason.
SELECT
    encounter_class,
    reason_code,
    count(*) AS encounter_count,
    count(*) FILTER (length_of_stay_num >= 1) AS full_day_count,
    sum(length_of_stay_num)::BIGINT AS stay_days,
    avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM (
    SELECT *, (epoch_us(stop_time) - epoch_us(start_time)) / 3600e6 AS hours
    FROM gold_fact_encounter
    WHERE start_time <= stop_time
)
GROUP BY encounter_class, reason_code
