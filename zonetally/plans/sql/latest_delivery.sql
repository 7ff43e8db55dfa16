SELECT
    market, dataset, cadence,
    market || '/' || dataset || '/' || cadence || '/Files/' AS received_path,
    market || '/' || cadence || '/' AS scan_path,
    folder AS latest_folder, coalesce(files, 0) AS files
FROM (SELECT DISTINCT market, d.dataset, cadence FROM objects, datasets d WHERE zone = 'RAW')
LEFT JOIN (
    SELECT market, dataset, folder, count(*) AS files FROM received GROUP BY market, dataset, folder
    QUALIFY folder = max(folder) OVER (PARTITION BY market, dataset)
) USING (market, dataset)
