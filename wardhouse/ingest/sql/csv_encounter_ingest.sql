-- Each encounter record with its status and, if all is well, its values.
WITH valid AS (
    SELECT
        file_id,
        line_no,
        max(text) FILTER (is_bound AND name = 'id') AS id,
        max(as_time) FILTER (is_bound AND name = 'start_ts') AS start_ts,
        max(as_time) FILTER (is_bound AND name = 'stop_ts') AS stop_ts,
        max(text) FILTER (is_bound AND name = 'patient') AS patient,
        max(text) FILTER (is_bound AND name = 'organization') AS organization,
        max(text) FILTER (is_bound AND name = 'payer') AS payer,
        max(text) FILTER (is_bound AND name = 'encounterclass') AS encounterclass,
        max(text) FILTER (is_bound AND name = 'code') AS code,
        max(text) FILTER (is_bound AND name = 'description') AS description,
        max(as_amount) FILTER (is_bound AND name = 'base_encounter_cost') AS base_encounter_cost,
        max(as_amount) FILTER (is_bound AND name = 'total_claim_cost') AS total_claim_cost,
        max(as_amount) FILTER (is_bound AND name = 'payer_coverage') AS payer_coverage,
        max(text) FILTER (is_bound AND name = 'reasoncode') AS reasoncode,
        max(text) FILTER (is_bound AND name = 'reasondescription') AS reasondescription
    FROM csv_fields
    WHERE source_table = 'encounter_lines'
    GROUP BY file_id, line_no
    HAVING 0 = count(text) FILTER (is_bound AND (
        name IN ('start_ts', 'stop_ts') AND as_time IS NULL
        OR name IN ('base_encounter_cost', 'total_claim_cost', 'payer_coverage')
            AND as_amount IS NULL
    ))
)
SELECT
    file_id,
    line_no,
    CASE WHEN is_malformed THEN 'malformed' WHEN valid.line_no IS NULL THEN 'bad_value' ELSE 'ok'
    END AS status,
    valid.* EXCLUDE (file_id, line_no)
FROM csv_records
LEFT JOIN valid USING (file_id, line_no)
WHERE source_table = 'encounter_lines' AND NOT is_header
