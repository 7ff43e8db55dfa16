SELECT
    path, zone AS reject_zone, record_no, row_key,
    coalesce(in_copy, 0) AS analytic_rows, coalesce(in_table, 0) AS table_rows
FROM reject_rows
SEMI JOIN (
    SELECT p.path, zone, record_no FROM hits h JOIN reject_paths p ON h.path = p.errors
    WHERE marker <> 'Failed unique check'
) USING (path, zone, record_no)
LEFT JOIN (
    SELECT path, row_values, count(*) AS in_copy FROM copy_rows WHERE zone = 'ANALYTIC' GROUP BY ALL
) USING (path, row_values)
LEFT JOIN (
    SELECT market, table_name, row_values, count(*) AS in_table FROM loaded_rows GROUP BY ALL
) USING (market, table_name, row_values)
WHERE analytic_rows + table_rows > 0
