"""DuckDB SQL reference implementations of selected queries, used for expected results in tests.

They compare all pairs or enumerate every window, so they only suit small tables with unique ids.
"""

NEAR_DUPLICATE_VECTORS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT ours.vec_id, theirs.vec_id AS other
    FROM usable AS ours JOIN usable AS theirs USING (label)
    WHERE ours.vec_id != theirs.vec_id
        AND list_cosine_similarity(ours.vector, theirs.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda start: array_to_string(words[start:start + 4], ' ')
    )) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), overlaps_of_pairs AS (
    SELECT ours.doc_id, theirs.doc_id AS other, count(*) AS shared
    FROM shingles AS ours JOIN shingles AS theirs USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, other
    FROM overlaps_of_pairs AS pairs
    JOIN sizes AS ours ON ours.doc_id = pairs.doc_id
    JOIN sizes AS theirs ON theirs.doc_id = other
    WHERE 100 * shared >= 85 * (ours.n_shingles + theirs.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, coalesce(strlen(text), 0) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc_id, start, substr(digits, 2 * start + 1, 100) AS content
    FROM (SELECT *, unnest(range(n_bytes - 49)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id
), stretches AS (
    -- What stays before each repeat, and before the end of the text.
    SELECT doc_id, start AS stop,
        lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS resumes
    FROM (SELECT * FROM repeats UNION ALL SELECT doc_id, n_bytes FROM texts)
), pieces AS (
    SELECT doc_id, n_bytes, stop,
        substr(digits, 2 * coalesce(resumes, 0) + 1, 2 * (stop - coalesce(resumes, 0))) AS piece
    FROM stretches JOIN texts USING (doc_id)
    WHERE resumes IS NULL OR resumes < stop OR stop = n_bytes
)
SELECT doc_id, n_bytes,
    (n_bytes - sum(length(piece)) // 2)::BIGINT AS n_removed,
    count(*) - 1 AS n_spans,
    sha256(unhex(string_agg(piece, '' ORDER BY stop))) AS kept_sha256
FROM pieces
GROUP BY doc_id, n_bytes
"""
