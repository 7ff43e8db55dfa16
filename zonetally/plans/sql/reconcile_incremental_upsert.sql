SELECT
    path, table_name, source_count, raw_records, cert_records, analytic_records,
    if(min(landed_at) < TIMESTAMP '2025-03-19 04:00:00', 1, 2) AS first_run,
    if(max(greatest(landed_at, manifest_landed_at)) < TIMESTAMP '2025-03-19 04:00:00', 1, 2)
        AS last_run
FROM copies JOIN file_sizes USING (path) LEFT JOIN manifests USING (path)
GROUP BY ALL
