WITH worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT row_number() OVER () AS row_no, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT coalesce(item_id::VARCHAR, '') AS item, text FROM benchmark
    )
),
texts AS MATERIALIZED (SELECT *, least(len(words), 10) AS width FROM worded),
item_windows AS (
    SELECT DISTINCT item, width, unnest([
        array_to_string(words[start:start + width - 1], ' ')
        FOR start IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM texts WHERE item IS NOT NULL AND width > 0
),
document_windows AS (
    SELECT row_no, unnest(range(1, len(words) - widths.width + 2)) AS start, unnest([
        array_to_string(words[place:place + widths.width - 1], ' ')
        FOR place IN range(1, len(words) - widths.width + 2)
    ]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows) AS widths WHERE item IS NULL
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT row_no, item, unnest(range(start, start + width)) AS place
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE item IS NULL
