SELECT
    market, table_name, arg_min(path, sequence_no) AS first_path,
    arg_max(path, sequence_no) AS last_path, count(*) AS deliveries,
    sum(lost)::BIGINT AS records_lost, bool_or(is_latest) AS ongoing
FROM (
    SELECT
        *, raw_records - coalesce(analytic_records, 0) AS lost,
        sequence_no - row_number() OVER (PARTITION BY market, table_name ORDER BY sequence_no)
            AS streak
    FROM deliveries JOIN file_sizes USING (path)
    WHERE zone = 'RAW' AND lost > 0
)
GROUP BY market, table_name, streak
HAVING count(*) >= 3
