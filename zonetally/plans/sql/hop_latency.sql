SELECT
    market, dataset, hop, count(*) AS files,
    count(*) FILTER (micros IS NULL) AS not_arrived,
    count(*) FILTER (micros < 0) AS out_of_order,
    quantile_disc(micros // 1000000, 0.5) FILTER (micros >= 0) AS p50_seconds,
    quantile_disc(micros // 1000000, 0.95) FILTER (micros >= 0) AS p95_seconds,
    max(micros // 1000000) FILTER (micros >= 0) AS max_seconds
FROM (
    SELECT u.market, u.dataset, hop, epoch_us(d.landed_at) - epoch_us(u.landed_at) AS micros
    FROM data_files u JOIN hops ON u.zone = upstream
    LEFT JOIN data_files d ON d.path = u.path AND d.zone = downstream
)
GROUP BY ALL
