"""Brute-force reference implementations, using no index, of the corpus queries that can be expressed in DuckDB SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

# DuckDB has no CRC-32 function, so it is computed byte by byte with a lookup table for the polynomial 0xEDB88320.
IMPORTANCE_SAMPLE = r"""
WITH words AS (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
),
features AS MATERIALIZED (
    SELECT doc_id, is_target, unnest(words) AS feature FROM words
    UNION ALL SELECT doc_id, is_target, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM words
),
remainders AS (
    SELECT list_transform(range(256), lambda byte: list_reduce(
        range(8), lambda state, bit: xor(state >> 1, (state & 1) * 3988292384), byte
    )) AS remainders
),
buckets AS (
    SELECT feature, xor(list_reduce(
        list_transform(regexp_extract_all(hex(encode(feature)), '..'), lambda digits: ('0x' || digits)::BIGINT),
        lambda state, byte: xor(state >> 8, remainders[(xor(state, byte) & 255) + 1]), 4294967295
    ), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features), remainders
),
hashed AS MATERIALIZED (SELECT doc_id, is_target, bucket FROM features JOIN buckets USING (feature)),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE)
    )) AS gain
    FROM (SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t FROM hashed GROUP BY 1)
),
weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM hashed JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id
),
scores AS (
    SELECT doc_id, len(words) AS n_words, coalesce(n_features, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM words LEFT JOIN weights USING (doc_id) WHERE NOT is_target
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_words >= 20 QUALIFY rank <= 25 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank, n_words FROM scores LEFT JOIN drawn USING (doc_id)
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens,
           list_transform(range(4), lambda i: ('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT) AS h
    FROM documents
),
cuts AS (
    SELECT *, len(tokens) AS n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
),
parts AS (
    SELECT *, coalesce(array_to_string(tokens[1:a], ''), '') AS prefix,
           coalesce(array_to_string(tokens[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(tokens[b + 1:], ''), '') AS suffix
    FROM cuts
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""
