WITH bound AS (
    SELECT table_name, column_name AS bound_name,
        row_number() OVER (PARTITION BY table_name ORDER BY ordinal) AS place
    FROM table_columns
    WHERE table_name IN ('car_values', 'van_values') AND column_name <> 'remark'
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY table_name, column_name)
)
SELECT
    path, record_no, v.table_name, delivery_date,
    max(as_integer) FILTER (bound_name = 'vehicle_id') AS vehicle_id,
    max(value) FILTER (bound_name = 'vehicle_code') AS vehicle_code,
    max(as_integer) FILTER (bound_name = 'reg_year') AS reg_year,
    max(value) FILTER (bound_name = 'plate') AS plate,
    max(as_integer) FILTER (bound_name = 'mileage') AS mileage,
    max(as_number) FILTER (bound_name = 'retail_value') AS retail_value,
    max(as_number) FILTER (bound_name = 'trade_value') AS trade_value,
    max(as_date) FILTER (bound_name = 'valued_on') AS valued_on
FROM copy_values v JOIN bound USING (table_name, place) LEFT JOIN deliveries USING (zone, path)
WHERE zone = 'RAW'
GROUP BY ALL
