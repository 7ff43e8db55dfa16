SELECT path, zone, ordinal, column_name, total AS sum_value
FROM column_totals JOIN table_columns USING (table_name, ordinal)
WHERE origin = 'copy' AND other_values = 0
