WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT
        side,
        id,
        row_number() OVER () AS text_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
places AS (
    SELECT side, id, text_no, len(words) AS size, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
),
-- Equal words that follow each other in both texts get the same diagonal and run.
meetings AS (
    SELECT
        document.id AS doc_id,
        document.place,
        item.id AS item_id,
        item.text_no,
        item.size,
        document.place - item.place AS diagonal,
        item.place - row_number() OVER (
            PARTITION BY document.id, item.text_no, document.place - item.place ORDER BY item.place
        ) AS run
    FROM places AS document
    JOIN places AS item USING (word)
    WHERE document.side = 'document' AND item.side = 'item'
),
hits AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, text_no, diagonal, run) AS length
    FROM meetings
    QUALIFY length >= least(size, 13)
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(
        coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')
    ) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(max(length), 0) AS longest_match
FROM split
LEFT JOIN hits ON hits.doc_id = split.id
WHERE side = 'document'
GROUP BY id
