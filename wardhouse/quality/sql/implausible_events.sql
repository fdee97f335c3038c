-- Facts and the rules of plausibility that they break.
SELECT * EXCLUDE (broken)
FROM (
    SELECT
        'encounter' AS fact_kind,
        encounter_id,
        '' AS procedure_code,
        unnest(['stops_before_start', 'after_death', 'negative_cost', 'over_covered']) AS rule,
        patient_id,
        date,
        unnest([
            stop_time < start_time,
            start_time::DATE > death_date,
            claim_amount < 0,
            coverage_amount > claim_amount
        ]) AS broken
    FROM gold_fact_encounter
    JOIN gold_dim_patient USING (patient_id)
    WHERE is_active
    UNION ALL
    SELECT
        'procedure',
        encounter_id,
        p.code,
        unnest([
            'stops_before_start', 'after_death', 'negative_cost', 'outside_encounter',
            'other_patient'
        ]),
        p.patient_id,
        p.date,
        unnest([
            p.stop_time < p.start_time,
            p.start_time::DATE > death_date,
            p.base_cost_amount < 0,
            p.start_time < e.start_time OR p.stop_time > e.stop_time,
            p.patient_id != e.patient_id
        ])
    FROM gold_fact_procedure p
    JOIN gold_dim_patient USING (patient_id)
    LEFT JOIN gold_fact_encounter e USING (encounter_id)
    WHERE is_active
)
WHERE broken
