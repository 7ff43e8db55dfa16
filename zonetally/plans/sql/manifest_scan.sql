SELECT
    manifest_path AS path, m.path AS data_path,
    m.path IN (SELECT o.path FROM objects o WHERE zone = 'RAW') AS has_data_file,
    status, source_count
FROM manifests m
