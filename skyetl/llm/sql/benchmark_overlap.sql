WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, is_item, id,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT line, is_item, id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), item_windows AS (
    SELECT id::VARCHAR AS item_id, next_words AS phrase
    FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 10)
), doc_windows AS (
    SELECT line, place, next_words[:width] AS phrase
    FROM ahead, (SELECT DISTINCT len(phrase) AS width FROM item_windows)
    WHERE NOT is_item
), hits AS (
    SELECT line, item_id, unnest(range(place, place + len(phrase))) AS word
    FROM doc_windows JOIN item_windows USING (phrase)
), found AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, found.line IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON texts.line = found.line
WHERE NOT is_item
