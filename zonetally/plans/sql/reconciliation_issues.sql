SELECT if(issue IN ('missing_table', 'unusable_manifest'), 'error', 'warning') AS severity, *
FROM (
    SELECT
        CASE WHEN prefix IS NULL THEN 'unknown_dataset' WHEN prefix_key IS NULL THEN 'wrong_prefix'
            WHEN prefix_named IS NULL THEN 'unknown_key' ELSE 'missing_table' END AS issue,
        path,
        CASE WHEN prefix IS NULL THEN string_split(path, '/')[2]
            ELSE coalesce(prefix_named, prefix_key, split_part(path, '/', -1)) END AS detail
    FROM routes WHERE prefix_table IS NULL
    UNION ALL
    SELECT
        unnest([
            if(raw_records IS NOT NULL AND status <> 'ok', 'unusable_manifest', NULL),
            if(raw_records IS NULL, 'absent_from_raw', NULL),
            if(cert_records IS NULL, 'absent_from_cert', NULL),
            if(analytic_records IS NULL, 'absent_from_analytic', NULL)
        ]),
        path,
        unnest([status, NULL, NULL, NULL])
    FROM routes JOIN file_sizes USING (path) LEFT JOIN manifests USING (path)
    WHERE prefix_table IS NOT NULL
)
WHERE issue IS NOT NULL
