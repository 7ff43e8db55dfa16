SELECT
    below + 1 AS gap_start, above - 1 AS gap_end, count(DISTINCT id) AS restorable_ids,
    time_before, time_after
FROM (
    SELECT
        id AS below, lead(id) OVER (ORDER BY id) AS above,
        "timestamp" AS time_before, lead("timestamp") OVER (ORDER BY id) AS time_after
    FROM audit_logs
    QUALIFY above - 1 > below
)
LEFT JOIN audit_copies ON id > below AND id < above
GROUP BY ALL
