WITH RECURSIVE links AS (
    SELECT later.path, earlier.path AS parent
    FROM data_files later
    JOIN manifests m ON m.path = later.path
    JOIN manifest_entries e ON e.path = manifest_path AND entry_key = 'Replaces'
    JOIN data_files earlier ON earlier.path = entry
    WHERE later.zone = 'RAW' AND earlier.zone = 'RAW' AND earlier.landed_at < later.landed_at
),
chains AS (
    SELECT DISTINCT parent AS path, parent AS original_path, 0 AS depth
    FROM links WHERE parent NOT IN (SELECT l.path FROM links l)
    UNION ALL
    SELECT links.path, original_path, depth + 1 FROM links JOIN chains ON parent = chains.path
)
SELECT *, path NOT IN (SELECT parent FROM links) AS is_current FROM chains
