WITH RECURSIVE members AS (
    SELECT id, '$' AS json_path, doc AS node FROM calls WHERE doc IS NOT NULL
    UNION ALL
    SELECT m.id, json_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM members m, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT
    api_name, json_path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
    count(DISTINCT id) AS payloads, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM members JOIN audit_logs USING (id)
GROUP BY ALL
