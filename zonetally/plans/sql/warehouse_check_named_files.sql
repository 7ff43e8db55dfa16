SELECT
    path, table_name, analytic_lines AS line_count, coalesce(table_size, 0) AS warehouse_count,
    if(line_count = warehouse_count, 'Match', 'Not Match') AS warehouse_status,
    abs(line_count - warehouse_count) AS warehouse_failed,
    format('{}: ana_records({}) vs. warehouse_count({})',
        warehouse_status, line_count, warehouse_count) AS reason
FROM copies JOIN file_sizes USING (path) LEFT JOIN table_sizes USING (market, table_name)
WHERE zone = 'ANALYTIC' AND contains(filename, dataset)
