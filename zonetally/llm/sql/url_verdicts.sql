WITH urls AS (
    SELECT
        page_id,
        translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS lowered,
        regexp_extract(lowered, '://([^/?#]*)', 1) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
judged AS (
    SELECT
        page_id,
        host,
        path,
        CASE
            WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/'
        END AS rule,
        regexp_matches(
            ' ' || regexp_replace(lowered, '[^a-z0-9]', ' ', 'g') || ' ',
            ' (casino|poker|bets|betting|cheap pills|viagra|porn|xxx|adserver) | ads track'
        ) OR regexp_matches(lowered, '(?s)/banners/.*\.gif([^a-z0-9]|$)') AS suspect
    FROM urls
)
SELECT page_id, host, path, rule,
    if(coalesce(rule IN ('net/', 'example.com/de/'), suspect), 'block', 'allow') AS verdict
FROM judged
