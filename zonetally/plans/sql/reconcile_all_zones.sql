SELECT
    path, dataset, file_date, processed_date_time, filename, source_count,
    raw_records, raw_failed_records, cert_records, cert_failed_records,
    analytic_records, analytic_failed_records, raw_column, cert_column, analytic_column,
    warehouse_status, warehouse_failed, analytic_col_sums, reason
FROM report WHERE route = 'prefix' AND counting = 'lines'
