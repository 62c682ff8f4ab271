-- Every window of every document is compared with every passage of its size, without any filter.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), tokenized AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), passages AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)), lambda n: array_to_string(words[n:n + 9], ' ')
    )) AS passage
    FROM tokenized
    WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(
            range(1, len(words) - size + 2), lambda n: array_to_string(words[n:n + size - 1], ' ')
        )) AS passage
    FROM tokenized, (SELECT DISTINCT size FROM passages)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM windows JOIN passages USING (size, passage)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM tokenized LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
