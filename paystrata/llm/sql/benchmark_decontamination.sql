WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
words AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM split
),
widths AS (
    SELECT DISTINCT least(n_words, 10) AS width FROM words WHERE item_id IS NOT NULL
),
windows AS (
    SELECT doc_id, item_id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, item_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS passage
    FROM words, widths
    WHERE item_id IS NULL OR width = least(n_words, 10)
    QUALIFY place + width - 1 <= n_words
),
hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL
),
findings AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN findings USING (doc_id)
WHERE item_id IS NULL
