WITH occurrences AS (
    SELECT *, row_number() OVER (PARTITION BY zone, path, row_values ORDER BY record_no) AS nth
    FROM copy_rows
),
sides AS (
    SELECT hop, 'lost' AS change, upstream AS own, downstream AS other FROM hops
    UNION ALL
    SELECT hop, 'added', downstream, upstream FROM hops
)
SELECT r.path, hop, change, r.record_no, r.row_key
FROM occurrences r
JOIN sides ON r.zone = own
JOIN copies c ON c.path = r.path AND c.zone = other
ANTI JOIN occurrences m
    ON m.path = r.path AND m.zone = other AND m.row_values = r.row_values AND m.nth = r.nth
