SELECT
    id, replace(strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_timestamp,
    api_name, payload
FROM audit_logs
