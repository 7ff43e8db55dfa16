SELECT
    market, table_name, row_key, arg_max(row_values, sequence_no) AS row_values,
    arg_min(path, sequence_no) AS first_path, arg_max(path, sequence_no) AS last_path
FROM deliveries JOIN keyed_rows USING (zone, path, market, table_name)
WHERE zone = 'ANALYTIC'
GROUP BY ALL
