WITH runs AS (
    SELECT
        market, table_name, row_key, row_values,
        min(delivery_date) AS valid_from, max(sequence_no) + 1 AS sequence_no
    FROM (
        SELECT *, sequence_no - row_number() OVER (
            PARTITION BY market, table_name, row_key, row_values ORDER BY sequence_no) AS run
        FROM deliveries JOIN keyed_rows USING (zone, path, market, table_name)
        WHERE zone = 'ANALYTIC'
    )
    GROUP BY market, table_name, row_key, row_values, run
)
SELECT
    market, table_name, row_key,
    (row_number() OVER (PARTITION BY market, table_name, row_key ORDER BY sequence_no))::INTEGER
        AS version,
    row_values, valid_from, delivery_date AS valid_to
FROM runs
LEFT JOIN (SELECT * FROM deliveries WHERE zone = 'ANALYTIC') USING (market, table_name, sequence_no)
