SELECT
    *,
    lag(hits) OVER dates AS previous_hits,
    (sum(hits) OVER (dates RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS hits_7_days
FROM (
    SELECT f.dataset, zone, marker, file_date, count(*) AS hits, count(DISTINCT path) AS files
    FROM hits JOIN reject_files f USING (path, zone)
    WHERE file_date IS NOT NULL
    GROUP BY ALL
)
WINDOW dates AS (PARTITION BY dataset, zone, marker ORDER BY file_date)
