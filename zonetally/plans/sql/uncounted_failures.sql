WITH folded AS (
    SELECT path, zone, record_no, regexp_replace(
        translate(unnest(cells), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[_ \t\n]+', ' ', 'g') AS cell
    FROM reject_records ANTI JOIN hits USING (path, zone, record_no)
)
SELECT
    path, zone, record_no,
    CASE WHEN count(marker) > 0 THEN 'misspelled'
        WHEN bool_or(contains(cell, 'failed')) THEN 'unknown' ELSE 'no_message' END AS kind,
    arg_min(marker, marker_no) AS likely_marker
FROM folded LEFT JOIN markers ON contains(cell, lower(marker))
GROUP BY ALL
