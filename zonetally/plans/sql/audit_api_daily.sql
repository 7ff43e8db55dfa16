SELECT
    "timestamp"::DATE AS day, api_name, count(*) AS calls,
    count(*) FILTER (status >= 400) AS failures, count(DISTINCT client) AS clients,
    quantile_disc(latency_ms, 0.5) AS p50_latency_ms,
    quantile_disc(latency_ms, 0.95) AS p95_latency_ms
FROM calls GROUP BY ALL
