SELECT
    path, records, (median(records) OVER recent)::DOUBLE AS baseline,
    CASE WHEN records < baseline / 2 THEN 'low' WHEN records > baseline * 2 THEN 'high'
        ELSE 'normal' END AS verdict
FROM deliveries JOIN sizes USING (zone, path)
WHERE zone = 'RAW'
WINDOW recent AS (
    PARTITION BY market, table_name ORDER BY sequence_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY sequence_no > 3
