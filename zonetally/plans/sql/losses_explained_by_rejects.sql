SELECT
    c.path, hop, u.records - d.records AS lost, coalesce(marked, 0) AS rejected,
    lost - rejected AS unexplained,
    CASE WHEN lost = 0 AND rejected = 0 THEN 'clean' WHEN unexplained = 0 THEN 'explained'
        WHEN unexplained > 0 THEN 'silent_loss' ELSE 'surplus' END AS verdict
FROM copies c
JOIN hops ON c.zone = upstream
JOIN sizes u ON u.path = c.path AND u.zone = upstream
JOIN sizes d ON d.path = c.path AND d.zone = downstream
LEFT JOIN reject_paths p ON p.path = c.path
LEFT JOIN (SELECT path, zone, count(DISTINCT record_no) AS marked FROM hits GROUP BY ALL) h
    ON h.path = p.errors AND h.zone = reject_zone
