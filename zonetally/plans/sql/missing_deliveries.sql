WITH delivered AS (
    SELECT *, if(cadence = 'DAILY', delivery_date, date_trunc('month', delivery_date)) AS period
    FROM deliveries JOIN datasets USING (dataset) WHERE zone = 'RAW'
),
expected AS (
    SELECT market, dataset, table_name, unnest(generate_series(
        first_period, DATE '2025-03-20', if(cadence = 'DAILY', INTERVAL 1 DAY, INTERVAL 1 MONTH)
    ))::DATE AS period
    FROM (
        SELECT market, dataset, table_name, cadence, min(period) AS first_period
        FROM delivered GROUP BY ALL
    )
)
SELECT
    market, dataset, e.table_name, e.period,
    bool_or(d.period = e.period) AS others_arrived,
    max(delivery_date) FILTER (d.table_name = e.table_name AND delivery_date < e.period)
        AS last_delivered
FROM expected e JOIN delivered d USING (market, dataset)
GROUP BY ALL
HAVING NOT bool_or(d.period = e.period AND d.table_name = e.table_name)
