SELECT
    path, zone, market, dataset, folder, filename,
    CASE WHEN path LIKE '%metadata.csv' THEN 'manifest' WHEN path LIKE '%schema.csv' THEN 'schema'
        ELSE 'data' END AS kind,
    folder[:4] || '-' || folder[5:6] || '-' || folder[7:] AS folder_date,
    coalesce(starts_with(filename, datasets.prefix), false) AS has_prefix,
    table_name
FROM objects LEFT JOIN datasets USING (dataset) LEFT JOIN routes USING (path)
WHERE path LIKE '%.csv'
