SELECT
    market, table_name, row_key,
    coalesce(len(in_file), 0) AS file_rows, coalesce(len(in_table), 0) AS table_rows,
    CASE WHEN table_rows = 0 THEN 'missing' WHEN file_rows = 0 THEN 'extra'
        WHEN list_has_all(in_file, in_table) AND list_has_all(in_table, in_file) THEN 'repeated'
        ELSE 'different' END AS issue
FROM (
    SELECT
        market, table_name, row_key,
        list(row_values ORDER BY row_values) FILTER (origin = 'copy') AS in_file,
        list(row_values ORDER BY row_values) FILTER (origin = 'table') AS in_table
    FROM deliveries d JOIN all_rows r USING (market, table_name)
    WHERE d.zone = 'ANALYTIC' AND is_latest
        AND (origin = 'table' OR (r.zone = 'ANALYTIC' AND r.path = d.path))
    GROUP BY ALL
)
WHERE in_file IS DISTINCT FROM in_table
