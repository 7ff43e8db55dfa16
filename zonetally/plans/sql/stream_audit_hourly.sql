SELECT
    date_trunc('hour', "timestamp") AS hour_start, api_name, count(*) AS calls,
    count(*) FILTER (status >= 400) AS failures, max(latency_ms) AS max_latency_ms,
    failures >= 5 AND failures * 4 > count(*) AS alert
FROM calls WHERE "timestamp" IS NOT NULL
GROUP BY hour_start, api_name
