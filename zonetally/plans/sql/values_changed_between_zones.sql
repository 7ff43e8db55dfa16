WITH keyed_values AS (
    SELECT v.*, row_key FROM copy_values v JOIN keyed_rows USING (zone, path, record_no)
)
SELECT
    path, row_key, ordinal, r.column_name, r.value AS raw_value, a.value AS analytic_value,
    CASE WHEN r.value IS NULL THEN 'filled' WHEN a.value IS NULL THEN 'nulled'
        WHEN r.as_number = a.as_number THEN 'reformatted' ELSE 'changed' END AS kind
FROM keyed_values r JOIN keyed_values a USING (path, row_key, ordinal)
WHERE r.zone = 'RAW' AND a.zone = 'ANALYTIC' AND r.value IS DISTINCT FROM a.value
