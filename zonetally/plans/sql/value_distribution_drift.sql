WITH steps AS (
    SELECT
        d.path, ordinal, column_name, p.path AS previous_path, as_number,
        count(*) FILTER (v.path = d.path) AS later, count(*) FILTER (v.path = p.path) AS earlier
    FROM deliveries d JOIN deliveries p USING (zone, market, table_name),
        unnest([d.path, p.path]) sides (side)
    JOIN copy_values v ON v.path = side AND v.zone = 'RAW'
    WHERE d.zone = 'RAW' AND d.sequence_no = p.sequence_no + 1
        AND data_type = 'NUMERIC' AND as_number IS NOT NULL
    GROUP BY ALL
)
SELECT
    path, ordinal, column_name, previous_path,
    sum(later)::BIGINT AS numbers, sum(earlier)::BIGINT AS previous_numbers, max(gap) AS distance
FROM (
    SELECT *, abs(
        sum(later) OVER rising / sum(later) OVER whole
            - sum(earlier) OVER rising / sum(earlier) OVER whole) AS gap
    FROM steps
    WINDOW whole AS (PARTITION BY path, ordinal),
        rising AS (PARTITION BY path, ordinal ORDER BY as_number)
)
GROUP BY ALL
HAVING numbers > 0 AND previous_numbers > 0
