-- The patient dimension as it stood before 2022-01-10.
SELECT * REPLACE (
    if(end_date < DATE '2022-01-10', end_date, NULL) AS end_date,
    coalesce(end_date >= DATE '2022-01-10', true) AS is_active
)
FROM gold_dim_patient
WHERE start_date < DATE '2022-01-10'
