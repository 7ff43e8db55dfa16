WITH RECURSIVE links AS (
    SELECT DISTINCT
        row_values[list_position(column_names, 'vehicle_id')] AS id,
        row_values[list_position(column_names, 'vehicle_code')] AS code
    FROM copy_rows JOIN known_tables USING (table_name)
    WHERE zone = 'RAW' AND id NOT IN ('0', '-1') AND code <> 'UNKNOWN'
),
edges AS (
    SELECT 'id:' || id AS node, 'code:' || code AS neighbour FROM links
    UNION ALL
    SELECT 'code:' || code, 'id:' || id FROM links
),
-- Only an id that shares no code with a smaller one can be the smallest of its group.
reach AS (
    SELECT id AS origin, 'id:' || id AS node
    FROM (SELECT id, id = min(id) OVER (PARTITION BY code) AS leads FROM links)
    GROUP BY id HAVING bool_and(leads)
    UNION
    SELECT origin, neighbour FROM reach JOIN edges USING (node)
),
members AS (
    SELECT id, code, min(origin) AS group_id
    FROM links JOIN reach ON node = 'id:' || id GROUP BY ALL
)
SELECT DISTINCT id AS vehicle_id, group_id, group_ids, group_codes
FROM members
JOIN (
    SELECT group_id, count(DISTINCT id) AS group_ids, count(DISTINCT code) AS group_codes
    FROM members GROUP BY ALL
) USING (group_id)
