SELECT
    path, first(path) OVER alike AS original_path, len(contents) AS records,
    (delivery_date - first(delivery_date) OVER alike)::INTEGER AS days_apart
FROM deliveries
JOIN (
    SELECT zone, path, list(to_json(row_values) ORDER BY row_values) AS contents
    FROM copy_rows GROUP BY ALL
) USING (zone, path)
WHERE zone = 'RAW'
WINDOW alike AS (PARTITION BY market, table_name, contents ORDER BY sequence_no)
QUALIFY path <> original_path
