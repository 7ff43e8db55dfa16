SELECT
    market, table_name, path,
    coalesce(len(list_intersect(in_file, in_table)), 0) AS shared_rows,
    shared_rows / (coalesce(len(in_file), 0) + len(in_table) - shared_rows) AS overlap,
    count(*) OVER (PARTITION BY market, table_name) - sequence_no AS deliveries_behind
FROM deliveries
JOIN (
    SELECT market, table_name, list(DISTINCT row_values) AS in_table FROM loaded_rows GROUP BY ALL
) USING (market, table_name)
LEFT JOIN (SELECT zone, path, list(DISTINCT row_values) AS in_file FROM copy_rows GROUP BY ALL)
    USING (zone, path)
WHERE zone = 'ANALYTIC'
QUALIFY row_number()
    OVER (PARTITION BY market, table_name ORDER BY overlap DESC, sequence_no DESC) = 1
