-- Removing the first disallowed character, against removing all of them.
SELECT
    source_table,
    column_name,
    count(value) AS value_count,
    count(*) FILTER (once != value) AS changed_count,
    count(*) FILTER (once != fully) AS still_dirty_count,
    count(*) FILTER (fully = '') AS emptied_count,
    count(DISTINCT value) AS distinct_raw,
    count(DISTINCT once) AS distinct_first,
    count(DISTINCT fully) AS distinct_full
FROM (
    SELECT
        *,
        ltrim(regexp_replace(value, $disallowed, ''), ' ') AS once,
        ltrim(regexp_replace(value, $disallowed, '', 'g'), ' ') AS fully
    FROM raw_cells
    WHERE (source_table, column_name) = ('patients', 'zip') OR column_name IN (
        'id', 'race', 'ethnicity', 'birthplace', 'address', 'city', 'state', 'county',
        'patient', 'payer', 'encounter', 'description', 'reasondescription'
    )
)
GROUP BY ALL
