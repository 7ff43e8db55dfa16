WITH marked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY dataset, marker) AS records,
        count(DISTINCT (path, zone, record_no)) OVER (PARTITION BY dataset) AS any_marker
    FROM (SELECT DISTINCT dataset, path, zone, record_no, marker FROM hits)
)
SELECT
    a.dataset, a.marker AS marker_a, b.marker AS marker_b, count(*) AS records_both,
    a.records AS records_a, b.records AS records_b,
    count(*) * a.any_marker / (a.records * b.records) AS lift
FROM marked a JOIN marked b USING (path, zone, record_no)
WHERE a.marker < b.marker
GROUP BY a.dataset, a.marker, b.marker, a.records, b.records, a.any_marker
