SELECT
    path, ordinal, column_name,
    max(coalesce(total, '0')) FILTER (zone = 'RAW') AS raw_total,
    max(coalesce(total, '0')) FILTER (zone = 'CERT') AS cert_total,
    max(coalesce(total, '0')) FILTER (zone = 'ANALYTIC') AS analytic_total,
    coalesce(sum(other_values), 0)::BIGINT AS skipped_values,
    coalesce(raw_total = cert_total AND cert_total = analytic_total, false) AS balanced
FROM copies JOIN table_columns USING (table_name)
LEFT JOIN (SELECT * FROM column_totals WHERE origin = 'copy') USING (zone, path, ordinal)
WHERE data_type IN ('INTEGER', 'NUMERIC')
GROUP BY path, ordinal, column_name
