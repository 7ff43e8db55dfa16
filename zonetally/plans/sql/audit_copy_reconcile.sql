SELECT
    day, count(source_id) AS source_ids, sum(held)::BIGINT AS copy_rows,
    count(*) FILTER (held = 0) AS missing_ids, count(*) FILTER (source_id IS NULL) AS extra_ids,
    count(*) FILTER (source_id IS NOT NULL AND held > 0 AND differs) AS changed_ids,
    sum(greatest(held - 1, 0))::BIGINT AS surplus_rows
FROM (
    SELECT
        a.id AS source_id, count(c.id) AS held, bool_or(c IS DISTINCT FROM a) AS differs,
        if(a.id IS NULL, min(c."timestamp"), min(a."timestamp"))::DATE AS day
    FROM audit_logs a FULL JOIN audit_copies c ON a.id = c.id
    GROUP BY a.id, c.id
)
GROUP BY day
