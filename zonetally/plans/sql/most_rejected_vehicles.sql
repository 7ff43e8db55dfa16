SELECT
    market, dataset,
    (row_number() OVER (PARTITION BY market, dataset ORDER BY files DESC, records DESC, vehicle_id))
        ::INTEGER AS place,
    vehicle_id, files, records, markers
FROM (
    SELECT
        market, dataset, cells[1] AS vehicle_id, count(DISTINCT path) AS files,
        count(DISTINCT (path, zone, record_no)) AS records, count(DISTINCT marker) AS markers
    FROM hits, spelling
    WHERE len(cells) > 1 AND NOT list_contains(null_tokens, cells[1])
    GROUP BY ALL
)
QUALIFY place <= 10
