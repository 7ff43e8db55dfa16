SELECT
    a.*,
    CASE WHEN count(c.id) = 0 THEN 'inserted'
        WHEN bool_or(c IS DISTINCT FROM a) THEN 'updated' ELSE 'unchanged' END AS action
FROM audit_logs a LEFT JOIN audit_copies c ON a.id = c.id
GROUP BY ALL
UNION ALL
SELECT *, 'kept' FROM audit_copies ANTI JOIN audit_logs USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC NULLS LAST, api_name DESC NULLS LAST, payload DESC NULLS LAST
) = 1
