SELECT
    market, table_name, ordinal, column_name, data_type, count(*) AS records,
    count(*) - count(value) AS null_values, count(DISTINCT value) AS distinct_values,
    count(*) FILTER (is_misfit) AS misfits, max(length(value))::INTEGER AS max_length,
    min(as_number) AS min_number, max(as_number) AS max_number,
    CASE count(value) WHEN 0 THEN NULL WHEN count(as_integer) THEN 'INTEGER'
        WHEN count(as_number) THEN 'NUMERIC' WHEN count(as_date) THEN 'DATE'
        ELSE 'STRING' END AS inferred_type
FROM copy_values WHERE zone = 'RAW'
GROUP BY ALL
