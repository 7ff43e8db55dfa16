SELECT
    path, cell_no, column_names[cell_no] AS expected, cells[cell_no] AS found,
    CASE WHEN expected IS NULL THEN 'added' WHEN found IS NULL THEN 'dropped'
        WHEN list_contains(column_names, found) THEN 'moved'
        WHEN translate(trim(found, ' '), capitals, lower(capitals))
            = translate(trim(expected, ' '), capitals, lower(capitals)) THEN 'respelled'
        ELSE 'renamed' END AS kind
FROM (
    SELECT
        path, column_names, cells, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
        unnest(generate_series(1, greatest(width, len(cells))))::INTEGER AS cell_no
    FROM all_records JOIN copies USING (zone, path) JOIN known_tables USING (table_name)
    WHERE record_no = 0
)
WHERE expected IS DISTINCT FROM found
