-- Cleaned ids with more than one raw spelling.
SELECT
    if(column_name = 'id', source_table[:-2], column_name) AS id_kind,
    ltrim(regexp_replace(value, $disallowed, ''), ' ') AS cleaned_id,
    list(DISTINCT value ORDER BY value) AS spellings,
    count(*) AS use_count
FROM raw_cells
WHERE column_name IN ('id', 'patient', 'payer', 'encounter') AND value IS NOT NULL
GROUP BY id_kind, cleaned_id
HAVING count(DISTINCT value) > 1
