SELECT
    path, zone, row_key, count(*) AS occurrences, count(DISTINCT row_values) AS distinct_rows,
    min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM copy_rows GROUP BY ALL HAVING occurrences > 1
