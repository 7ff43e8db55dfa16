WITH checked AS (
    SELECT *, CASE WHEN len(cells) <> len(row_values) THEN 'width'
        WHEN missing IS NOT NULL THEN 'required' WHEN misfit IS NOT NULL THEN 'type' END AS fault
    FROM copy_rows
    JOIN (
        SELECT
            zone, path, record_no,
            arg_min(column_name, place) FILTER (required AND value IS NULL) AS missing,
            arg_min(column_name, place) FILTER (is_misfit) AS misfit
        FROM copy_values GROUP BY ALL
    ) USING (zone, path, record_no)
    WHERE zone = 'RAW'
)
SELECT
    path, record_no, row_key, coalesce(fault, 'duplicate') AS reason,
    CASE fault WHEN 'required' THEN missing WHEN 'type' THEN misfit END AS column_name
FROM checked
QUALIFY fault IS NOT NULL
    OR row_number() OVER (PARTITION BY path, row_key, fault ORDER BY record_no) > 1
