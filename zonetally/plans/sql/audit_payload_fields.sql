SELECT
    id,
    CASE WHEN payload IS NULL THEN 'absent' WHEN doc IS NULL THEN 'invalid'
        WHEN json_type(doc) = 'OBJECT' THEN 'object' ELSE 'other' END AS payload_state,
    market, table_name, client, status, latency_ms,
    if(json_type(doc, '$.error.code') = 'VARCHAR', doc ->> '$.error.code', NULL) AS error_code,
    if(json_type(doc, '$.request.vehicle_ids') = 'ARRAY',
        json_array_length(doc, '$.request.vehicle_ids'), NULL)::INTEGER AS vehicle_count
FROM calls
