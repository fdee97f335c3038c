-- Nulls, distinct values, skew, blanks and length of every raw column.
SELECT
    source_table,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    max(occurrences) AS top_count,
    if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
    if(is_text, max(length(value)), NULL)::INT AS max_length
FROM (
    SELECT
        *,
        count(value) OVER (PARTITION BY source_table, column_name, value) AS occurrences,
        NOT regexp_matches(column_name, '(date|_ts|_at|_cost|_coverage)$') AS is_text
    FROM raw_cells
)
GROUP BY source_table, column_name, is_text
