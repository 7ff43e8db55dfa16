-- The terms that the other statements in this folder are written in, as common table
-- expressions for DuckDB. They aim to be plain, not fast.

objects AS (
    SELECT *, parts[1] AS market, parts[2] AS dataset, parts[-2] AS folder, parts[-1] AS filename
    FROM (SELECT *, string_split(path, '/') AS parts FROM zone_objects)
    WHERE zone IN ('RAW', 'CERT', 'ANALYTIC')
),
data_files AS (
    SELECT * FROM objects
    WHERE path LIKE '%.csv' AND path NOT LIKE '%schema.csv' AND path NOT LIKE '%metadata.csv'
),
received AS (
    SELECT * FROM objects JOIN datasets USING (dataset)
    WHERE zone = 'RAW' AND path LIKE '%.csv'
        AND starts_with(path, market || '/' || dataset || '/' || cadence || '/Files/')
        AND NOT contains(path, 'metadata') AND NOT contains(path, 'schema')
),
hops (hop, upstream, downstream, reject_zone) AS (
    VALUES ('RAW>CERT', 'RAW', 'CERT', 'RAW'), ('CERT>ANALYTIC', 'CERT', 'ANALYTIC', 'CERTIFY')
),
markers AS (
    SELECT unnest(phrases) AS marker, generate_subscripts(phrases, 1) AS marker_no
    FROM (
        SELECT [
            'Failed null check', 'Failed CapCode value', 'Failed CapId value',
            'Failed year column value', 'Failed plate column value', 'Failed Volume check',
            'Failed unique check'
        ] AS phrases
    )
),
spelling AS (
    SELECT [
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ] AS null_tokens
),

-- Catalog and routes.
table_columns AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY ordinal) AS place
    FROM warehouse_columns
),
known_tables AS (
    SELECT
        table_name,
        count(*) AS width,
        list(column_name ORDER BY place) AS column_names,
        coalesce(list(place ORDER BY place) FILTER (in_key), []) AS key_places
    FROM table_columns GROUP BY ALL
),
route_keys AS (
    SELECT DISTINCT
        path, dataset, filename, prefix,
        replace(replace(filename, prefix, ''), '.csv', '') AS stem,
        CASE WHEN starts_with(filename, prefix)
            THEN if(dated_names, string_split(stem, '_')[-1], stem) END AS prefix_key
    FROM data_files LEFT JOIN datasets USING (dataset)
),
routes AS (
    SELECT DISTINCT
        path, prefix, prefix_key, n.table_key AS exact_key,
        p.table_name AS prefix_named, k.table_name AS exact_named,
        pt.table_name AS prefix_table, kt.table_name AS exact_table,
        coalesce(pt.table_name, kt.table_name) AS table_name
    FROM route_keys r
    LEFT JOIN prefix_routes p ON p.dataset = r.dataset AND p.table_key = prefix_key
    LEFT JOIN known_tables pt ON pt.table_name = p.table_name
    LEFT JOIN name_keys n ON n.filename = r.filename
    LEFT JOIN key_tables k ON k.table_key = n.table_key
    LEFT JOIN known_tables kt ON kt.table_name = k.table_name
),
copies AS (
    SELECT data_files.*, table_name FROM data_files JOIN routes USING (path)
    WHERE table_name IS NOT NULL
),
deliveries AS (
    SELECT
        *,
        row_number() OVER series AS sequence_no,
        lead(path) OVER series IS NULL AS is_latest
    FROM (SELECT *, try_strptime(folder, '%Y%m%d')::DATE AS delivery_date FROM copies)
    WHERE regexp_full_match(folder, '\d{8}') AND year(delivery_date) > 0
    WINDOW series AS (PARTITION BY zone, market, table_name ORDER BY delivery_date, path)
),

-- Records and cells, of the zones and of the error folders alike.
file_lines AS (
    SELECT false AS is_reject, zone, path, line_no, line
    FROM zone_lines SEMI JOIN objects USING (zone, path)
    UNION ALL
    SELECT true, zone, path, line_no, line
    FROM reject_lines WHERE zone IN ('RAW', 'CERTIFY') AND path LIKE '%.csv'
),
quoted_lines AS (
    SELECT *, sum(quotes) OVER (PARTITION BY is_reject, zone, path ORDER BY line_no) AS seen
    FROM (SELECT *, length(line) - length(replace(line, '"', '')) AS quotes FROM file_lines)
),
record_texts AS (
    SELECT
        is_reject, zone, path, count(*) AS line_count,
        string_agg(line || if(seen % 2 = 1, chr(10), ''), '' ORDER BY line_no) AS record,
        row_number() OVER (PARTITION BY is_reject, zone, path ORDER BY start_no)
            - (zone = 'ANALYTIC')::INTEGER AS record_no
    FROM (
        SELECT *, count_if((seen - quotes) % 2 = 0)
            OVER (PARTITION BY is_reject, zone, path ORDER BY line_no) AS start_no
        FROM quoted_lines
    )
    GROUP BY is_reject, zone, path, start_no
    HAVING trim(record, ' ' || chr(9)) <> ''
),
comma_pieces AS (
    SELECT *, sum(quotes) OVER (PARTITION BY record ORDER BY piece_no) - quotes AS seen
    FROM (
        SELECT *, length(piece) - length(replace(piece, '"', '')) AS quotes
        FROM (
            SELECT record, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
            FROM (SELECT DISTINCT record, string_split(record, ',') AS pieces FROM record_texts)
            WHERE contains(record, '"')
        )
    )
),
quoted_cells AS (
    SELECT
        record,
        list(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) ORDER BY cell_no) AS cells
    FROM (
        SELECT record, cell_no, string_agg(piece, ',' ORDER BY piece_no) AS cell
        FROM (
            SELECT *, count_if(seen % 2 = 0) OVER (PARTITION BY record ORDER BY piece_no) AS cell_no
            FROM comma_pieces
        )
        GROUP BY record, cell_no
    )
    GROUP BY record
),
all_records AS (
    SELECT r.*, coalesce(q.cells, string_split(record, ',')) AS cells
    FROM record_texts r LEFT JOIN quoted_cells q USING (record)
),
data_records AS (
    SELECT * FROM all_records WHERE NOT is_reject AND record_no > 0
),
reject_records AS (
    SELECT *, string_split(path, '/')[1] AS market, string_split(path, '/')[2] AS dataset
    FROM all_records WHERE is_reject
),
reject_files AS (
    SELECT
        path, zone, dataset, count(*) AS records, string_split(path, '/')[-1] AS filename,
        CASE WHEN regexp_matches(filename, '^\d{8}') AND filename NOT LIKE '0000%'
            THEN try_strptime(filename[:8], '%Y%m%d')::DATE END AS file_date
    FROM reject_records GROUP BY path, zone, dataset
),
hits AS (
    SELECT *
    FROM (
        SELECT *, unnest(cells) AS message, generate_subscripts(cells, 1) AS cell_no
        FROM reject_records
    )
    JOIN markers ON contains(message, marker)
),

-- Counts and manifests.
sizes AS (
    SELECT zone, path, coalesce(lines, 0) AS lines, coalesce(records, 0) AS records
    FROM objects
    LEFT JOIN (SELECT zone, path, count(*) AS lines FROM zone_lines GROUP BY ALL) USING (zone, path)
    LEFT JOIN (SELECT zone, path, count(*) AS records FROM data_records GROUP BY ALL)
        USING (zone, path)
),
file_sizes AS (
    SELECT
        path,
        max(records) FILTER (zone = 'RAW') AS raw_records,
        max(records) FILTER (zone = 'CERT') AS cert_records,
        max(records) FILTER (zone = 'ANALYTIC') AS analytic_records,
        max(greatest(lines - 1, 0)) FILTER (zone = 'ANALYTIC') AS analytic_lines
    FROM sizes GROUP BY path
),
table_sizes AS (
    SELECT market, table_name, count(*) AS table_size FROM warehouse_rows GROUP BY ALL
),
manifest_entries AS (
    SELECT
        r.path,
        r.cells[list_position(h.cells, 'Key')] AS entry_key,
        r.cells[list_position(h.cells, 'Value')] AS entry
    FROM data_records h JOIN data_records r USING (zone, path)
    WHERE zone = 'RAW' AND r.path LIKE '%.metadata.csv' AND h.record_no = 1 AND r.record_no > 1
        AND list_has_all(h.cells, ['Key', 'Value'])
    QUALIFY row_number() OVER (PARTITION BY r.path, entry_key ORDER BY r.record_no) = 1
),
manifests AS (
    SELECT
        o.path AS manifest_path, o.path[:-14] || '.csv' AS path, o.landed_at AS manifest_landed_at,
        CASE WHEN regexp_full_match(entry, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(entry AS DECIMAL(38, 9)) END AS stated,
        CASE WHEN stated = trunc(stated) THEN try_cast(stated AS BIGINT) END AS source_count,
        CASE WHEN e.path IS NULL THEN 'no_total' WHEN source_count IS NULL THEN 'bad_total'
            ELSE 'ok' END AS status
    FROM objects o
    LEFT JOIN manifest_entries e ON e.path = o.path AND entry_key = 'Total Records'
    WHERE zone = 'RAW' AND o.path LIKE '%.metadata.csv'
),

-- Rows, keys and values, of copies, of their rejects and of the warehouse alike.
reject_paths AS (
    SELECT DISTINCT
        path, market, table_name,
        path[:cut] || 'Errors/' || path[cut + 7:-length(filename) - 2] || '_' || filename AS errors
    FROM (SELECT *, strpos(path, '/Files/') AS cut FROM copies)
    WHERE cut > 0 AND contains(path[cut + 7:], '/')
),
all_rows AS (
    SELECT
        *,
        coalesce(array_to_string([coalesce(row_values[i], '') FOR i IN key_places], '|'), '')
            AS row_key
    FROM (
        SELECT
            origin, market, table_name, zone, path, record_no, cells, key_places,
            [if(list_contains(null_tokens, cells[i]), NULL, cells[i]) FOR i IN range(1, width + 1)]
                AS row_values
        FROM spelling, (
            SELECT 'copy' AS origin, market, table_name, zone, path, record_no, cells
            FROM data_records JOIN copies USING (zone, path)
            UNION ALL
            SELECT 'reject', p.market, table_name, zone, p.path, record_no, cells
            FROM reject_records r JOIN reject_paths p ON r.path = p.errors
            UNION ALL
            SELECT 'table', market, table_name, NULL, NULL, NULL, cells FROM warehouse_rows
        )
        JOIN known_tables USING (table_name)
    )
),
copy_rows AS (SELECT * FROM all_rows WHERE origin = 'copy'),
reject_rows AS (SELECT * FROM all_rows WHERE origin = 'reject'),
loaded_rows AS (SELECT * FROM all_rows WHERE origin = 'table'),
keyed_rows AS (
    SELECT * FROM copy_rows
    QUALIFY row_number() OVER (PARTITION BY zone, path, row_key ORDER BY record_no) = 1
),
all_values AS (
    SELECT
        origin, market, zone, path, record_no, c.*, row_values[place] AS value,
        CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(value AS DECIMAL(38, 9)) END AS as_number,
        CASE WHEN regexp_full_match(value, ' *[+-]?\d+ *')
            THEN try_cast(value AS BIGINT) END AS as_integer,
        CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value NOT LIKE '0000%'
            THEN try_cast(value AS DATE) END AS as_date,
        value IS NOT NULL AND CASE data_type
            WHEN 'INTEGER' THEN as_integer IS NULL
            WHEN 'NUMERIC' THEN as_number IS NULL
            WHEN 'DATE' THEN as_date IS NULL
            ELSE false END AS is_misfit
    FROM all_rows JOIN table_columns c USING (table_name)
),
copy_values AS (SELECT * FROM all_values WHERE origin = 'copy'),
column_totals AS (
    SELECT
        origin, market, table_name, zone, path, ordinal,
        rtrim(rtrim(coalesce(sum(as_number), 0)::VARCHAR, '0'), '.') AS total,
        count(*) - count(value) AS null_values,
        count(value) - count(as_number) AS other_values
    FROM all_values GROUP BY ALL
),

-- The reconciliation report, once for each kind of route and each way to count a file.
routed AS (
    SELECT 'prefix' AS route, path, prefix_table AS table_name FROM routes
    UNION ALL
    SELECT 'exact', path, exact_table FROM routes
),
analytic_totals AS (
    SELECT
        route, path, ordinal, column_name,
        rtrim(rtrim(coalesce(sum(try_cast(value AS DECIMAL(38, 9))), 0)::VARCHAR, '0'), '.')
            AS sum_value
    FROM (
        SELECT *, if(list_contains(null_tokens, cells[place]), NULL, cells[place]) AS value
        FROM spelling, data_records JOIN routed USING (path) JOIN table_columns USING (table_name)
        WHERE zone = 'ANALYTIC'
    )
    GROUP BY ALL
    HAVING bool_and(
        value IS NULL OR regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
),
report AS (
    SELECT
        route, path, dataset, folder, filename,
        folder[:4] || '-' || folder[5:6] || '-' || folder[7:] AS file_date,
        '21/03/2025 T 04:05:06' AS processed_date_time,
        s.raw_records IS NOT NULL AS in_raw,
        if(in_raw, coalesce(m.source_count, 0), 0) AS source_count,
        coalesce(s.raw_records, 0) AS raw_records,
        coalesce(coalesce(m.source_count, 0) - s.raw_records, 0) AS raw_failed_records,
        coalesce(s.cert_records, 0) AS cert_records,
        coalesce(coalesce(s.raw_records, 0) - s.cert_records, 0) AS cert_failed_records,
        coalesce(s.analytic_records, 0) AS analytic_records,
        coalesce(coalesce(s.cert_records, 0) - s.analytic_records, 0) AS analytic_failed_records,
        if(in_raw, width, 0) AS raw_column,
        if(s.cert_records IS NULL, 0, width) AS cert_column,
        if(s.analytic_records IS NULL, 0, width) AS analytic_column,
        counting,
        if(counting = 'lines', analytic_lines, s.analytic_records) AS in_file,
        coalesce(table_size, 0) AS in_table,
        CASE WHEN in_file = in_table THEN 'Match' WHEN in_file <> in_table THEN 'Not Match'
            ELSE '' END AS warehouse_status,
        coalesce(abs(in_file - in_table), 0) AS warehouse_failed,
        coalesce(sums, []) AS analytic_col_sums,
        coalesce(warehouse_status || ': ana_records(' || in_file || ') vs. warehouse_count('
            || in_table || ')', '') AS reason
    FROM (VALUES ('records'), ('lines')) countings (counting), routed
    JOIN known_tables USING (table_name)
    JOIN (SELECT DISTINCT path, market, dataset, folder, filename FROM data_files) USING (path)
    JOIN file_sizes s USING (path)
    LEFT JOIN manifests m USING (path)
    LEFT JOIN table_sizes USING (market, table_name)
    LEFT JOIN (
        SELECT route, path,
            list({'column_name': column_name, 'sum_value': sum_value} ORDER BY ordinal) AS sums
        FROM analytic_totals GROUP BY ALL
    ) USING (route, path)
    WHERE s.raw_records IS NULL OR coalesce(m.status, 'ok') = 'ok'
),

-- The audit log.
parsed_payloads AS (
    SELECT payload, try_cast(payload AS JSON) AS doc
    FROM (SELECT payload FROM audit_logs UNION SELECT payload FROM audit_copies)
    -- DuckDB tolerates trailing commas, NaN and infinities.
    WHERE json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
),
valid_payloads AS (
    SELECT * FROM parsed_payloads
    ANTI JOIN (
        SELECT payload FROM parsed_payloads, json_tree(doc) node
        WHERE len(json_keys(node.value)) > list_unique(json_keys(node.value))
    ) USING (payload)
),
calls AS (
    SELECT
        a.*, doc,
        if(json_type(doc, '$.market') = 'VARCHAR', doc ->> '$.market', NULL) AS market,
        if(json_type(doc, '$.table') = 'VARCHAR', doc ->> '$.table', NULL) AS table_name,
        if(json_type(doc, '$.client') = 'VARCHAR', doc ->> '$.client', NULL) AS client,
        if(json_type(doc, '$.status') LIKE '%BIGINT',
            try_cast(doc ->> '$.status' AS BIGINT), NULL) AS status,
        if(json_type(doc, '$.latency_ms') LIKE '%BIGINT',
            try_cast(doc ->> '$.latency_ms' AS BIGINT), NULL) AS latency_ms,
        if(json_type(doc, '$.retry_of') LIKE '%BIGINT',
            try_cast(doc ->> '$.retry_of' AS BIGINT), NULL) AS retry_of
    FROM audit_logs a LEFT JOIN valid_payloads USING (payload)
)
