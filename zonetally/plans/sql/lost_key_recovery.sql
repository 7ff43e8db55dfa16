WITH arrived AS (
    SELECT d.*, row_key FROM deliveries d JOIN keyed_rows USING (zone, path) WHERE zone = 'ANALYTIC'
),
lost AS (
    SELECT d.*, row_key
    FROM deliveries d JOIN keyed_rows r USING (path) ANTI JOIN arrived USING (path, row_key)
    WHERE d.zone = 'ANALYTIC' AND r.zone = 'RAW'
)
SELECT
    l.path, l.row_key, arg_min(a.path, a.sequence_no) AS recovered_path,
    min(a.delivery_date - l.delivery_date)::INTEGER AS days_to_recover
FROM lost l
LEFT JOIN arrived a ON a.market = l.market AND a.table_name = l.table_name
    AND a.row_key = l.row_key AND a.sequence_no > l.sequence_no
GROUP BY ALL
