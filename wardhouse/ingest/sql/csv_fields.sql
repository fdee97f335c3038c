-- Every field of the well-formed records, with the values that its text can be read as.
SELECT
    *,
    field_no = min(field_no) OVER (PARTITION BY source_table, file_id, name) AS is_bound,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
        THEN try_cast(text AS DATE) END AS as_date,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}Z?')
        AND text >= '0001' THEN try_cast(text[:19] AS TIMESTAMP) END AS as_time,
    CASE WHEN regexp_full_match(text, '-?\d{1,16}(\.\d\d?)?')
        THEN try_cast(text AS DECIMAL(18, 2)) END AS as_amount
FROM (
    SELECT
        source_table,
        file_id,
        line_no,
        generate_subscripts(fields, 1)::INT AS field_no,
        lower(unnest(header)) AS name,
        nullif(unnest(fields), '') AS text
    FROM csv_records
    WHERE NOT is_header AND NOT is_malformed
)
