"""Brute-force DuckDB reference queries for the corpus jobs expressible in SQL. Tests compare job output against them."""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
        FROM document_windows JOIN item_windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
"""

WORDS_AFTER_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS position, unnest(words) AS word FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM numbered
), repeats AS (
    SELECT *, position + 50 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS came_earlier
    FROM windows
), judged AS (
    SELECT *, bool_or(came_earlier) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
