WITH texts AS (
    SELECT row_number() OVER () AS row_no, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT true AS is_document, doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT false, NULL, CAST(item_id AS VARCHAR), text FROM benchmark
    )
), places AS (
    SELECT row_no, is_document, item_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT item_id, word, run FROM runs WHERE NOT is_document AND len(run) = least(n_words, 10)
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_no, windows.item_id, unnest(range(place, place + len(windows.run))) AS hit
        FROM runs JOIN windows ON runs.word = windows.word AND runs.run[:len(windows.run)] = windows.run
        WHERE is_document
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE is_document
