SELECT
    market, table_name, path,
    CASE WHEN path IS NULL THEN 'no_delivery'
        WHEN in_file IS NOT DISTINCT FROM in_table THEN 'unchanged' ELSE 'reloaded' END AS action,
    coalesce(table_size, 0) AS rows_before,
    if(path IS NULL, table_size, coalesce(len(in_file), 0)) AS rows_after
FROM (SELECT * FROM deliveries WHERE zone = 'ANALYTIC' AND is_latest)
LEFT JOIN (
    SELECT zone, path, list(row_values ORDER BY row_values) AS in_file FROM copy_rows GROUP BY ALL
) USING (zone, path)
LEFT JOIN (
    SELECT market, table_name, list(row_values ORDER BY row_values) AS in_table
    FROM loaded_rows GROUP BY ALL
) USING (market, table_name)
FULL JOIN table_sizes USING (market, table_name)
