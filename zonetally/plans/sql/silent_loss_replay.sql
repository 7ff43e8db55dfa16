SELECT path, row_key, record_no, row_values
FROM keyed_rows
ANTI JOIN (SELECT path, row_key FROM copy_rows WHERE zone = 'ANALYTIC') USING (path, row_key)
ANTI JOIN reject_rows USING (path, row_key)
WHERE zone = 'RAW'
