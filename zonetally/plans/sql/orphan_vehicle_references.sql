WITH parents AS (SELECT * FROM deliveries WHERE zone = 'CERT' AND ends_with(table_name, '_trims')),
vehicles AS (
    SELECT d.*, row_values[list_position(column_names, 'vehicle_id')] AS vehicle_id
    FROM deliveries d JOIN known_tables USING (table_name) JOIN copy_rows USING (zone, path)
    WHERE zone = 'CERT'
)
SELECT path, vehicle_id, table_name, count(*) AS records
FROM vehicles
SEMI JOIN parents USING (market, dataset, delivery_date)
ANTI JOIN (SELECT * FROM vehicles SEMI JOIN parents USING (path))
    USING (market, dataset, delivery_date, vehicle_id)
WHERE regexp_matches(table_name, '_(prices|extras|specs)$') AND vehicle_id IS NOT NULL
GROUP BY ALL
