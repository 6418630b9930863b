WITH texts AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, size, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT item_id, words, least(len(words), 13) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0)
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts WHERE doc_id IS NOT NULL
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM placed
),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows ON word = run[1] AND ahead[1:size] = run
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
