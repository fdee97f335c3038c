-- Malformed patient records, missing required values and invalid dates.
SELECT file_id, line_no, '*' AS column_name, 'malformed' AS problem, raw_text AS raw_value
FROM csv_records
WHERE source_table = 'patient_lines' AND NOT is_header AND is_malformed
UNION ALL
SELECT file_id, line_no, name, 'missing', NULL
FROM (
    SELECT *, unnest(['id', 'first_name', 'last_name']) AS name
    FROM csv_records
    WHERE source_table = 'patient_lines' AND NOT is_header AND NOT is_malformed
)
ANTI JOIN (FROM csv_fields WHERE is_bound AND text IS NOT NULL)
    USING (source_table, file_id, line_no, name)
UNION ALL
SELECT file_id, line_no, name, 'bad_date', text
FROM csv_fields
WHERE source_table = 'patient_lines' AND is_bound AND name IN ('birthdate', 'deathdate')
    AND text IS NOT NULL AND as_date IS NULL
