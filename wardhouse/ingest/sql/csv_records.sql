-- Every raw line as its fields, null if it is malformed, beside the fields of its file's header.
SELECT
    *,
    line_no = min(line_no) OVER file AS is_header,
    first(fields) OVER file AS header,
    NOT coalesce(len(fields) = len(header), false) AS is_malformed
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(',' || raw_text, '(,("([^"]|"")*"|[^,"]*))+') THEN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || raw_text, ',("([^"]|"")*"|[^,"]*)', 1)
        ] END AS fields
    FROM (
        SELECT 'encounter_lines' AS source_table, * FROM encounter_lines
        UNION ALL
        SELECT 'patient_lines', * FROM patient_lines
    )
)
WINDOW file AS (PARTITION BY source_table, file_id ORDER BY line_no)
