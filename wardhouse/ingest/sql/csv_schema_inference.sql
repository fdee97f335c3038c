-- The first type that all values below each header field fit.
SELECT
    source_table,
    file_id,
    field_no,
    column_name,
    count(text) AS value_count,
    CASE
        WHEN count(text) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(text, '-?(0|[1-9]\d{0,17})')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '-?(0|[1-9]\d{0,17})(\.\d+)?')) THEN 'double'
        WHEN count(as_date) = count(text) THEN 'date'
        WHEN count(as_time) = count(text) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM (
    SELECT
        source_table,
        file_id,
        generate_subscripts(header, 1)::INT AS field_no,
        unnest(header) AS column_name
    FROM csv_records
    WHERE is_header
)
LEFT JOIN csv_fields USING (source_table, file_id, field_no)
GROUP BY ALL
