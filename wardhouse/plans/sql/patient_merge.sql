-- The daily aggregate with each person's facts under the id that has been known longest.
WITH RECURSIVE members AS (
    SELECT DISTINCT ltrim(regexp_replace(id, $disallowed, ''), ' ') AS patient_id, cluster_id
    FROM patient_identity_clusters
),
same_person (patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM members
    UNION
    SELECT same_person.patient_id, b.patient_id
    FROM same_person
    JOIN members a ON a.patient_id = other_id
    JOIN members b ON b.cluster_id = a.cluster_id
),
survivors AS (
    SELECT same_person.patient_id, first(other_id ORDER BY start_date, other_id) AS survivor_id
    FROM same_person
    JOIN gold_dim_patient d ON d.patient_id = other_id
    GROUP BY ALL
)
SELECT
    date, d.dim_patient_key, dim_payer_key, d.patient_id, payer_id,
    d.start_date AS patient_start_date,
    count(*) AS total_encounter_num,
    sum(same_day_procedures)::BIGINT AS total_procedure_num,
    sum(same_day_procedures)::BIGINT AS total_diagnosis_num,
    sum(claim_amount) AS total_claim_amount,
    sum(coverage_amount) AS total_coverage_amount,
    sum(patient_pay_amount) AS total_patient_pay_amount
FROM counted_encounters e
JOIN survivors s ON s.patient_id = e.patient_id
JOIN gold_dim_patient d
    ON d.patient_id = survivor_id AND d.start_date <= date AND (d.end_date IS NULL OR d.end_date > date)
GROUP BY ALL
