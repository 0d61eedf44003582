"""Brute-force DuckDB reference queries for this package's exact results that SQL can express."""

TOP_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

JACCARD_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS word
    FROM documents
), placed AS (
    SELECT doc_id, len(word) AS n, unnest(word) AS word, generate_subscripts(word, 1) AS place
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS word
    FROM texts
), placed AS (
    SELECT is_item, id, number, len(word) AS n, unnest(word) AS word,
        generate_subscripts(word, 1) AS place
    FROM words
), ahead AS (
    SELECT is_item, id, n, place, list(word) OVER ten AS run
    FROM placed
    WINDOW ten AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT id AS item_id, run FROM ahead WHERE is_item AND len(run) = least(n, 10)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM ahead, (SELECT DISTINCT len(run) AS size FROM windows), windows
    WHERE NOT is_item AND len(ahead.run) >= size AND ahead.run[:size] = windows.run
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(word) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(list_count(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN totals USING (id)
WHERE NOT is_item
"""
