-- Each encounter with its patient and payer, then and now.
SELECT
    encounter_id, date, f.patient_id, f.payer_id, encounter_class, claim_amount, patient_pay_amount,
    v.patient_fullname, v.gender, v.marital_status, v.city, v.state, v.zip,
    (
        year(date) - year(v.birth_date)
        - (strftime(date, '%m%d') < strftime(v.birth_date, '%m%d'))::INT
    )::INT AS age_years,
    y.payer_name,
    patient_now.city AS current_city,
    payer_now.payer_name AS current_payer_name
FROM gold_fact_encounter f
JOIN gold_dim_patient v USING (dim_patient_key)
JOIN gold_dim_payer y USING (dim_payer_key)
JOIN gold_dim_patient patient_now ON patient_now.patient_id = f.patient_id AND patient_now.is_active
JOIN gold_dim_payer payer_now ON payer_now.payer_id = f.payer_id AND payer_now.is_active
