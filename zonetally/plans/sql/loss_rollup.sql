SELECT *, (raw_records - analytic_records) / nullif(raw_records, 0) AS loss_rate
FROM (
    SELECT
        (3 - bit_count(grouping(dataset, table_name, month)))::INTEGER AS level,
        dataset, table_name, month, count(*) AS files,
        count(*) FILTER (cert_records IS NULL OR analytic_records IS NULL) AS incomplete_files,
        sum(raw_records)::BIGINT AS raw_records,
        coalesce(sum(cert_records), 0)::BIGINT AS cert_records,
        coalesce(sum(analytic_records), 0)::BIGINT AS analytic_records
    FROM (SELECT *, date_trunc('month', delivery_date)::DATE AS month FROM deliveries)
    JOIN file_sizes USING (path)
    WHERE zone = 'RAW'
    GROUP BY ROLLUP (dataset, table_name, month)
)
WHERE files > 0
