SELECT DISTINCT c.*, if(c.payload IS NULL, NULL, doc IS NOT NULL) AS payload_valid
FROM audit_copies c LEFT JOIN valid_payloads USING (payload)
