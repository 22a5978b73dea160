"""DuckDB reference queries that independently validate the corpus queries expressible in SQL."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item, width,
           unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM items WHERE width > 0
), runs AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (run)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       found IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
