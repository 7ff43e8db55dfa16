SELECT
    path,
    CASE WHEN prefix IS NULL THEN 'unknown_dataset' WHEN prefix_key IS NULL THEN 'wrong_prefix'
        WHEN prefix_named IS NULL THEN 'unknown_key' ELSE 'missing_table' END AS prefix_reason,
    prefix_key AS table_key,
    CASE WHEN exact_key IS NULL THEN 'unknown_name' WHEN exact_named IS NULL THEN 'unknown_key'
        ELSE 'missing_table' END AS exact_reason,
    count(*)::INTEGER AS zones
FROM routes JOIN data_files USING (path)
WHERE table_name IS NULL
GROUP BY ALL
