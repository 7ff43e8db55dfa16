WITH RECURSIVE links AS (
    SELECT id, retry_of FROM calls WHERE retry_of < id AND retry_of IN (SELECT id FROM audit_logs)
),
chains AS (
    SELECT id, id AS root_id, 0 AS depth FROM audit_logs ANTI JOIN links USING (id)
    UNION ALL
    SELECT links.id, root_id, depth + 1 FROM links JOIN chains ON retry_of = chains.id
)
SELECT
    id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS chain_calls,
    first_value(status) OVER (PARTITION BY root_id ORDER BY id DESC) AS final_status
FROM chains JOIN calls USING (id)
