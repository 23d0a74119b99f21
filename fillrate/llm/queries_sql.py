"""Independent DuckDB reference implementations of the corpus queries expressible in SQL."""

EXACT_COPIES = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = min(doc_id) OVER same AS kept, sha256(plain) AS text_sha256
    FROM (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
        FROM documents)
    WINDOW same AS (PARTITION BY plain)"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT asking.vec_id AS query_id, found.vec_id,
            list_inner_product(asking.vector, found.vector)::BIGINT AS score
        FROM vectors AS asking JOIN vectors AS found ON asking.vec_id != found.vec_id
        WHERE asking.vec_id % 50 = 0)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5"""

NEAR_COPIES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([
            concat_ws(' ', words[n], words[n + 1], words[n + 2])
            FOR n IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
        JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
    reachable (doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
    SELECT doc_id, n_shingles, min(reached) AS component_id
    FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL"""
