-- The named fields of comma-separated files with a header, with times in one form.
SELECT source_table, file_id, line_no, name, coalesce(as_time::VARCHAR, text) AS value
FROM csv_fields
JOIN csv_records USING (source_table, file_id, line_no)
WHERE fields != header
