SELECT market, table_name, table_schema, column_count, coalesce(table_size, 0) AS row_count
FROM (
    SELECT
        market, table_name, count(*)::INTEGER AS column_count,
        string_agg(column_name || ':' || data_type, ',' ORDER BY ordinal) AS table_schema
    FROM (SELECT market FROM objects UNION SELECT market FROM warehouse_rows), warehouse_columns
    GROUP BY ALL
)
LEFT JOIN table_sizes USING (market, table_name)
