SELECT
    path, source_count, raw_records, cert_records, analytic_records,
    CASE WHEN list_count([source_count, raw_records, cert_records, analytic_records]) < 4
            THEN 'incomplete'
        WHEN list_unique([source_count, raw_records, cert_records, analytic_records]) = 1
            THEN 'balanced'
        ELSE 'unbalanced' END AS state,
    max(greatest(landed_at, manifest_landed_at)) AS last_landed_at
FROM copies JOIN file_sizes USING (path) LEFT JOIN manifests USING (path)
GROUP BY ALL
