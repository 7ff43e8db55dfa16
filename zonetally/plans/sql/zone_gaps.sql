SELECT
    path,
    coalesce(max(state) FILTER (zone = 'RAW'), 'absent') AS raw_state,
    coalesce(max(state) FILTER (zone = 'CERT'), 'absent') AS cert_state,
    coalesce(max(state) FILTER (zone = 'ANALYTIC'), 'absent') AS analytic_state,
    count(manifest_path) > 0 AS has_manifest
FROM (
    SELECT *, CASE WHEN lines = 0 THEN 'zero_bytes' WHEN records = 0 THEN 'no_records'
        ELSE 'filled' END AS state
    FROM data_files JOIN sizes USING (zone, path)
)
LEFT JOIN manifests USING (path)
GROUP BY path
HAVING count(*) FILTER (state = 'filled') < 3 OR NOT has_manifest
