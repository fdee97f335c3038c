-- Acute encounters, each followed back through those that stopped at most two hours before it.
WITH RECURSIVE acute AS (
    SELECT *
    FROM gold_fact_encounter
    WHERE encounter_class IN ('URGENTCARE', 'EMERGENCY', 'INPATIENT') AND start_time < stop_time
),
links AS (
    SELECT
        e.encounter_id,
        earlier.encounter_id AS predecessor_id,
        coalesce(e.claim_amount, 0)::DECIMAL(38, 2) AS claim
    FROM acute e
    LEFT JOIN acute earlier
        ON earlier.patient_id = e.patient_id
        AND earlier.stop_time BETWEEN e.start_time - INTERVAL 2 HOUR AND e.start_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY e.encounter_id ORDER BY earlier.stop_time DESC, earlier.encounter_id
    )
),
chains (encounter_id, predecessor_id, root_id, depth, path_claim_amount) AS (
    SELECT encounter_id, predecessor_id, encounter_id, 0::BIGINT, claim
    FROM links
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT l.encounter_id, l.predecessor_id, root_id, depth + 1, path_claim_amount + claim
    FROM links l
    JOIN chains c ON c.encounter_id = l.predecessor_id
)
SELECT * FROM chains
