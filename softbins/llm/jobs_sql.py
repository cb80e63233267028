"""Brute-force DuckDB reference queries that define the expected output of each job."""

BEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS pos
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, words[pos:pos + size - 1] AS part, count(*) AS f
    FROM starts, range(1, 6) sizes(size)
    WHERE pos + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 100
), candidates AS (
    SELECT lang, part, array_to_string(part, ' ') AS phrase, f AS a FROM counts WHERE len(part) >= 2
), cuts AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, n, (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(part))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.part = c.part[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.part = c.part[k + 1:]
    JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts c
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = c.lang AND longer.phrase != c.phrase AND longer.a >= c.a
        AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
)
QUALIFY rank <= 2000
"""
