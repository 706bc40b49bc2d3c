WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM split
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM words
    QUALIFY place + 34 <= n_words
),
repeated AS (
    SELECT doc_id, place, true AS starts_repeat
    FROM windows
    WHERE passage IN (SELECT passage FROM windows GROUP BY passage HAVING count(*) > 1)
),
kept AS (
    SELECT doc_id, place, word
    FROM words LEFT JOIN repeated USING (doc_id, place)
    QUALIFY count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) = 0
),
rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN rest USING (doc_id)
