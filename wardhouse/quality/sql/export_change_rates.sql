-- How fast each attribute changes in each export, against its median over all exports.
SELECT
    * EXCLUDE (patient_days, tolerated),
    CASE WHEN changed_count > tolerated
        THEN changed_count * ln(changed_count / tolerated) - changed_count + tolerated > -ln(0.005)
        ELSE false
    END AS suspect
FROM (
    SELECT
        *,
        median(daily_rate) OVER (PARTITION BY attribute) AS usual_rate,
        2 * greatest(usual_rate, 0.001) * patient_days AS tolerated
    FROM (
        SELECT
            load_date,
            attribute,
            count(*) AS compared_count,
            count(*) FILTER (old_value IS DISTINCT FROM new_value) AS changed_count,
            sum(load_date - previous_date) AS patient_days,
            changed_count / patient_days AS daily_rate
        FROM patient_attribute_steps
        GROUP BY load_date, attribute
    )
)
