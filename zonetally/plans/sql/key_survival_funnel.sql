SELECT
    market, table_name, path,
    count(row_key) AS raw_keys,
    count(*) FILTER (in_cert) AS cert_keys,
    count(*) FILTER (in_cert AND in_analytic) AS analytic_keys,
    count(*) FILTER (in_cert AND in_analytic AND loaded) AS warehouse_keys,
    count(*) FILTER (loaded AND NOT (in_cert AND in_analytic)) AS bypassed_keys
FROM deliveries
LEFT JOIN (
    SELECT
        path, row_key, bool_or(zone = 'CERT') AS in_cert, bool_or(zone = 'ANALYTIC') AS in_analytic
    FROM copy_rows GROUP BY ALL HAVING bool_or(zone = 'RAW')
) USING (path)
LEFT JOIN (SELECT DISTINCT market, table_name, row_key, true AS loaded FROM loaded_rows)
    USING (market, table_name, row_key)
WHERE zone = 'RAW' AND is_latest
GROUP BY ALL
