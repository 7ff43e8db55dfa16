SELECT market, table_name, record_no, path, row_values
FROM deliveries JOIN copy_rows USING (zone, path, market, table_name)
WHERE zone = 'ANALYTIC' AND is_latest
