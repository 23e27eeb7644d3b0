"""Brute-force DuckDB SQL reference implementations of the deterministic corpus queries."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH forms AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS form
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY form ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY form) AS group_size,
       doc_id = keep_id AS kept,
       sha256(form) AS text_sha256
FROM forms
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), placed AS (
    SELECT doc_id, len(w) AS n_words, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM words
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
                                      lead(word, 3) OVER own, lead(word, 4) OVER own) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other, shared = a.n AND shared = b.n AS same_set
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), reachable AS (
    SELECT doc_id, doc_id AS one FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(one) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = s.doc_id AND same_set), doc_id) AS set_id
FROM sizes s
"""
