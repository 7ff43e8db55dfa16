WITH snapshots AS (
    SELECT market, table_name, sequence_no, row_key, row_values
    FROM deliveries JOIN keyed_rows USING (zone, path, market, table_name)
    WHERE zone = 'ANALYTIC'
)
SELECT
    path, row_key,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN row_values IS NULL THEN 'delete'
        ELSE 'update' END AS change,
    CASE WHEN change = 'update' THEN array_to_string([
        column_names[i] FOR i IN range(1, width + 1) IF row_values[i] IS DISTINCT FROM earlier[i]
    ], ',') END AS changed_columns
FROM snapshots
FULL JOIN (
    SELECT market, table_name, sequence_no + 1 AS sequence_no, row_key, row_values AS earlier
    FROM snapshots
) USING (market, table_name, sequence_no, row_key)
JOIN deliveries USING (market, table_name, sequence_no)
JOIN known_tables USING (table_name)
WHERE zone = 'ANALYTIC' AND row_values IS DISTINCT FROM earlier
