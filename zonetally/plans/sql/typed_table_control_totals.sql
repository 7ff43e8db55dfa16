WITH typed_values AS (
    SELECT 'orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lineitem', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT *, regexp_matches(data_type, 'INT$|INTEGER|DECIMAL|FLOAT|DOUBLE') AS is_numeric
    FROM information_schema.columns
)
SELECT
    table_name, ordinal_position AS ordinal, column_name, count(*) AS row_count,
    count(*) - count(value) AS null_count, is_numeric,
    CASE WHEN is_numeric THEN coalesce(fsum(amount) FILTER (isfinite(amount)), 0) END AS total
FROM (SELECT *, try_cast(value AS DOUBLE) AS amount FROM typed_values)
JOIN declared USING (table_name, column_name)
GROUP BY table_name, ordinal_position, column_name, is_numeric
