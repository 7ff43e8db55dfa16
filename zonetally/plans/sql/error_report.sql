SELECT
    path, zone, f.dataset, file_date,
    DATE '2025-03-21' AS processed_date, '04:05-06' AS processed_time, filename, records,
    count(*) FILTER (marker_no = 1) AS failed_null_check,
    count(*) FILTER (marker_no = 2) AS failed_capcode_value,
    count(*) FILTER (marker_no = 3) AS failed_capid_value,
    count(*) FILTER (marker_no = 4) AS failed_year_column_value,
    count(*) FILTER (marker_no = 5) AS failed_plate_column_value,
    count(*) FILTER (marker_no = 6) AS failed_volume_check,
    count(*) FILTER (marker_no = 7) AS failed_unique_check
FROM reject_files f LEFT JOIN hits USING (path, zone)
GROUP BY ALL
