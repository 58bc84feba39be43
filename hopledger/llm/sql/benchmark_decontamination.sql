WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), item_windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))])
               AS passage
    FROM texts
    WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, size,
           unnest(generate_series(1, len(words) - size + 1)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)])
               AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT id, item, unnest(range(place, place + size)) AS word
    FROM document_windows JOIN item_windows USING (size, passage)
)
SELECT id AS doc_id,
       len(any_value(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
