SELECT
    u.path, hop, u.landed_at + INTERVAL 6 HOURS AS deadline, d.landed_at AS arrived_at,
    if(arrived_at IS NULL, 'missing', 'late') AS state
FROM data_files u JOIN hops ON u.zone = upstream
LEFT JOIN data_files d ON d.path = u.path AND d.zone = downstream
WHERE deadline < TIMESTAMP '2025-03-21 04:05:06' AND (arrived_at IS NULL OR arrived_at > deadline)
