-- Every cell of the four raw tables, as text.
SELECT 'patients' AS source_table, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'payers' AS source_table, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM payers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'encounters' AS source_table, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM encounters)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'procedures' AS source_table, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM procedures)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
