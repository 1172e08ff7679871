"""Shared SQL fragments for the DuckDB reference queries.

The SQL reads the input tables as views of the same names. It shares no code with the Spark jobs and
favours readability over performance. DuckDB's lowercasing of final sigma and dotted capital I differs from
full Unicode case mapping, so texts containing them are covered by the unit tests instead.
"""

from __future__ import annotations

_WHITESPACE = r"[ \t\n\x0B\f\r]"
_UINT32_MODULUS = 2**32

BOTH_SPLITS = """
    SELECT 'train' AS _split, review, label FROM reviews_train
    UNION ALL SELECT 'test', review, label FROM reviews_test
"""
SPLIT_NAMES = "(VALUES ('train'), ('test')) AS splits(_split)"
VALID_ROW_FILTER = "label IS NOT NULL AND trim(review, ' ') <> ''"
NEW_REVIEWS = "SELECT DISTINCT * FROM new_reviews"
REQUESTS = "SELECT DISTINCT * FROM scoring_requests"
GOLD_FEATURES = (
    "review, label, label_idx, review_length, word_count, length_bucket, is_long_review"
)


def cleaned(text: str) -> str:
    without_html = f"regexp_replace({text}, '<[^>]+>', ' ', 'g')"
    return f"trim(regexp_replace({without_html}, '{_WHITESPACE}+', ' ', 'g'), ' ')"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def gold(raw: str) -> str:
    """Return SQL that computes the gold features of a table or subquery with ``review`` and ``label``."""
    return f"""
        SELECT review, label, try_cast(label::HUGEINT - 1 AS INT) AS label_idx,
               length(review)::INT AS review_length, len(string_split(review, ' '))::INT AS word_count,
               CASE WHEN length(review) < 100 THEN 'short' WHEN length(review) < 500 THEN 'medium'
                    WHEN length(review) < 1000 THEN 'long' ELSE 'very_long' END AS length_bucket,
               (length(review) >= 500)::INT AS is_long_review
        FROM (SELECT {cleaned("review")} AS review, label
              FROM (SELECT DISTINCT review, label FROM {raw} WHERE {VALID_ROW_FILTER}))
    """


GOLD_SPLITS = f"""
    SELECT *, 'train' AS _split FROM ({gold("reviews_train")})
    UNION ALL SELECT *, 'test' FROM ({gold("reviews_test")})
"""


def labelled(raw: str) -> str:
    """Return SQL that selects the gold rows with valid binary labels, numbered by ``row_id``."""
    return f"SELECT row_number() OVER () AS row_id, * FROM ({gold(raw)}) WHERE label IN (1, 2)"


def pieces(text: str) -> str:
    """Return a SQL expression that splits text into a list of tokens, including stop words."""
    trimmed = f"regexp_replace(lower({text}), '{_WHITESPACE}+$', '')"
    return f"""
        CASE WHEN {text} = '' THEN [''] WHEN {trimmed} = '' THEN []
             ELSE string_split(regexp_replace({trimmed}, '{_WHITESPACE}', ' ', 'g'), ' ') END
    """


def terms(relation: str) -> str:
    """Return SQL that explodes ``review`` into one row per token, dropping stop words and keeping all input columns."""
    return f"""
        SELECT * FROM (SELECT *, unnest({pieces("review")}) AS token FROM {relation})
        WHERE token NOT IN (SELECT word FROM stop_words)
    """


def _rotate_left(value: str, bits: int) -> str:
    return f"((({value}) * {2**bits}) % {_UINT32_MODULUS} + ({value}) // {2 ** (32 - bits)})"


def slots(tokens: str) -> str:
    """Return SQL that maps each distinct ``token`` to its ``slot``: the low 18 bits of MurmurHash3 x86_32, seed 42."""
    little_endian = " || ".join(
        f"substr(digits, 8 * i + {start}, 2)" for start in (7, 5, 3, 1)
    )
    return f"""
        WITH encoded AS (
            SELECT token, strlen(token) AS size, hex(encode(token)) || '00000000' AS digits
            FROM (SELECT DISTINCT token FROM {tokens})
        ), blocks AS (
            SELECT token, size, list_transform(
                list_transform(range(size // 4 + 1),
                               lambda i: ('0x' || {little_endian})::BIGINT::HUGEINT * 3432918353 % {_UINT32_MODULUS}),
                lambda k: {_rotate_left("k", 15)} * 461845907 % {_UINT32_MODULUS}) AS mixed
            FROM encoded
        ), folded AS (
            SELECT token, xor(xor(list_reduce(
                list_prepend(42::HUGEINT, mixed[:size // 4]),
                lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + 3864292196) % {_UINT32_MODULUS}), mixed[-1]), size::HUGEINT) AS h0
            FROM blocks
        ), finished AS (
            SELECT token, xor(h0, h0 >> 16) * 2246822507 % {_UINT32_MODULUS} AS h1, xor(h1, h1 >> 13) * 3266489909 % {_UINT32_MODULUS} AS h2
            FROM folded
        )
        SELECT token, (xor(h2, h2 >> 16) % 262144)::INT AS slot FROM finished
    """


def hashed(relation: str) -> str:
    """Return SQL that yields one row per term occurrence, with all input columns plus ``token`` and ``slot``."""
    return f"""
        WITH occurrences AS MATERIALIZED ({terms(relation)})
        SELECT * FROM occurrences JOIN ({slots("occurrences")}) USING (token)
    """


LATEST_VERSION_FILTER = (
    "model_version = (SELECT max(model_version) FROM model_versions)"
)


def scored(query: str, versions: str = LATEST_VERSION_FILTER) -> str:
    """Return SQL that scores each row once per version, adding ``model_version, margin, probability, prediction``."""
    return f"""
        WITH given AS MATERIALIZED ({query}),
        texts AS (SELECT DISTINCT review FROM given),
        sums AS (
            SELECT review, model_version, sum(idf * coefficient) AS weight
            FROM ({hashed("texts")}) JOIN model_weights USING (slot) GROUP BY ALL
        ), margins AS (
            SELECT given.*, v.model_version,
                   CASE WHEN given.review IS NOT NULL THEN v.intercept + coalesce(sums.weight, 0) END AS margin
            FROM given JOIN (SELECT * FROM model_versions WHERE {versions}) AS v ON true
            LEFT JOIN sums ON sums.review = given.review AND sums.model_version = v.model_version
        )
        SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction FROM margins
    """


PARSED_REQUESTS = f"""
    SELECT *, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body, '$.dataframe_records') = 'ARRAY' THEN list_transform(
            json_extract(body, '$.dataframe_records[*]'), lambda entry: json_extract_string(entry, '$.Review')
        ) END
    END AS texts
    FROM ({REQUESTS})
"""

REQUEST_RECORDS = f"""
    SELECT request_id, received_at, (generate_subscripts(texts, 1) - 1)::INT AS record_pos, unnest(texts) AS review
    FROM ({PARSED_REQUESTS})
"""

# Common table expressions ``files`` (one row per upload) and ``records`` (one row per record of a valid file).
VALIDATED_UPLOADS = r"""
    file_lines AS (
        SELECT upload_id, split_name, list_filter(list_transform(
            regexp_extract_all(regexp_replace(coalesce(content, ''), '^\x{FEFF}', '') || chr(10),
                               '(?:"[^"]*"|[^"\n])*\n'),
            lambda line: regexp_replace(line, '\r?\n$', '')), lambda line: line <> '') AS lines
        FROM review_uploads
    ), file_fields AS (
        SELECT *, list_transform(lines, lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS fields
        FROM file_lines
    ), files AS (
        SELECT *, CASE WHEN len(lines) = 0 THEN 'empty'
                       WHEN fields[1] IN (['Review', 'Label'], ['Label', 'Review']) THEN 'ok'
                       ELSE 'bad_header' END AS status
        FROM file_fields
    ), positioned AS (
        SELECT upload_id, split_name, fields[1] AS header, (generate_subscripts(lines[2:], 1) - 1)::INT AS record_pos,
               unnest(lines[2:]) AS line, unnest(fields[2:]) AS cells
        FROM files WHERE status = 'ok'
    ), records AS (
        SELECT upload_id, split_name, record_pos, line,
               nullif(cells[list_position(header, 'Review')], '') AS review,
               nullif(cells[list_position(header, 'Label')], '') AS label_text,
               CASE WHEN regexp_full_match(label_text, '-?[0-9]+') THEN try_cast(label_text AS BIGINT) END AS label,
               CASE WHEN len(cells) <> 2 THEN 'bad_field_count'
                    WHEN label_text IS NOT NULL AND label IS NULL THEN 'bad_label' END AS reason
        FROM positioned
    )
"""
