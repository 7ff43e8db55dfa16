SELECT
    d.market, d.table_name, c.ordinal, column_name,
    coalesce(f.total, '0') AS file_total, coalesce(t.total, '0') AS table_total,
    coalesce(f.null_values, 0) AS file_nulls, coalesce(t.null_values, 0) AS table_nulls,
    if(file_total = table_total AND file_nulls = table_nulls, 'Match', 'Not Match') AS status
FROM deliveries d JOIN table_columns c USING (table_name)
LEFT JOIN column_totals f ON f.zone = d.zone AND f.path = d.path AND f.ordinal = c.ordinal
LEFT JOIN column_totals t ON t.origin = 'table' AND t.market = d.market
    AND t.table_name = d.table_name AND t.ordinal = c.ordinal
WHERE d.zone = 'ANALYTIC' AND is_latest AND data_type IN ('INTEGER', 'NUMERIC')
