SELECT
    path, count(*) AS calls, count(DISTINCT client) AS clients,
    min("timestamp") AS first_call, max("timestamp") AS last_call,
    raw_records - analytic_records AS records_lost
FROM (
    SELECT * FROM calls JOIN deliveries USING (market, table_name)
    WHERE zone = 'ANALYTIC' AND landed_at <= "timestamp"
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, path DESC) = 1
)
JOIN file_sizes USING (path)
GROUP BY ALL
