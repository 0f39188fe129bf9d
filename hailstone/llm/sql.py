"""Reference DuckDB SQL for the corpus queries that can be fully expressed in SQL."""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN original <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000 THEN max(page_id) OVER (PARTITION BY html) END AS original
    FROM pages)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 20 = 0)
QUALIFY rank <= 20"""
