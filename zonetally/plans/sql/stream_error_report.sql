SELECT
    dataset, zone, marker, count(*) AS hits,
    count(DISTINCT (path, record_no)) AS records, count(DISTINCT path) AS files
FROM hits GROUP BY ALL
