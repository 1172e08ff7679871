"""Remove near-duplicate lines using an exact set-similarity join in pure Spark SQL.

1. Count token frequencies and sort each line's distinct tokens rarest first.
2. Deduplicate lines with identical token sets, so that a boilerplate line enters the join only once.
3. Similar sets must share a prefix token, so self-join the sets on their prefix tokens with length, positional and
   bitmap filters. This is a semi join: it yields candidate sets without materializing the pairs.
4. Fetch the candidates' actual tokens and verify Jaccard similarity: first against the earliest candidate for each
   token, which resolves large clusters in linear time, then any unmatched lines against all earlier candidates.

The filters come from PPJoin (Xiao et al., 2008), with extended prefixes for long lines (Wang et al., 2012) and
parity bitmaps (Sandes et al., 2017). None of them produces false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reviewmill.llm.staging import (
    DOCUMENT_KEY,
    Materializer,
    join_on_document_key,
    select_with_document_key,
    aggregate_for_skew_join,
    staging,
)
from reviewmill.runtime import session_settings
from reviewmill.sources.storage import materialize_for_application

MIN_SIMILARITY_PERCENT = 80

# Number of hash buckets for token counts. Bounds the lookup table sent to every task at one byte per bucket.
RARITY_BUCKETS = 2**20

# For every this many tokens in a line, the prefix grows by one token and a match must share one more prefix token.
_TOKENS_PER_EXTRA_MATCH = 64

# Spark generates code for plain expressions but interprets lambdas, so the bitmaps unroll this many keys per line.
_COMPILED_KEYS = 64

# Spark rejects subqueries in lambdas because they might reference a lambda argument. The rarity subquery does not.
_SUBQUERY_IN_LAMBDA_CONF = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}

# Counting does one bucket lookup per token, which is faster in a vectorized hash map sized to hold all buckets.
_VECTORIZED_AGG_CONF = {
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        RARITY_BUCKETS.bit_length() - 1
    ),
}

# Later steps write many small files, and each task that reads them opens one file per shuffle partition.
_LOW_FILE_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "1m"}

# Hashes rarely repeat, so Parquet dictionary encoding would be wasted work.
_DISABLE_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

# Skip ANSI checks: the filters run on every pair of entries sharing a token, and their arithmetic cannot overflow.
_DISABLE_ANSI_CONF = {"spark.sql.ansi.enabled": "false"}

_OTHER_WHITESPACE = "\t\v\f\r"
_SET_SUMMARY_COLUMNS = ("fingerprint", "size", "even_bits", "odd_bits")
_REMOVED_SCHEMA = "array<struct<line: int, match_doc_id: bigint, match_line: int>>"


def dedup_lines(
    documents: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    rarity_buckets: int = RARITY_BUCKETS,
) -> DataFrame:
    """Remove from ``text`` every line that is a near-duplicate of an earlier line in the corpus.

    Lines are split on line feeds, lowercased and tokenized on ASCII whitespace. Two lines are near-duplicates if
    their token sets have a Jaccard similarity of at least ``min_percent`` percent. Lines are ordered by document id,
    then line number, and an earlier line counts as a match even if it is removed itself.

    Adds ``removed_lines``: the zero-based number of each removed line, with the ``match_doc_id`` and ``match_line``
    of an earlier line that it matches. ``rarity_buckets`` must be a power of two and affects only performance.

    Blank lines are kept. Rows with null or empty text, or a null id, are excluded from matching and pass through
    unchanged. Texts and lines are never truncated. Duplicate rows count as one document and get the same result;
    different texts with the same id are ordered by text hash.
    """
    if not 2 <= min_percent <= 100:
        raise ValueError("min_percent must lie between 2 and 100")
    spark = documents.sparkSession
    keyed_documents = select_with_document_key(documents, "text").filter(
        col("doc_id").isNotNull()
    )
    settings = _SUBQUERY_IN_LAMBDA_CONF | _LOW_FILE_OPEN_COST_CONF
    with session_settings(spark, settings), staging(
        spark, _DISABLE_DICTIONARY_OPTIONS
    ) as materialize:
        token_sets, exact_duplicates = _dedup_token_sets(
            keyed_documents,
            _build_rarity_sort_key(keyed_documents, rarity_buckets),
            min_percent,
            materialize,
        )
        matches = exact_duplicates.unionByName(
            _find_earlier_matches(keyed_documents, token_sets, min_percent, materialize)
        )
        removed_line = struct(
            "place.line", col("match.doc_id").alias("match_doc_id"), col("match.line")
        )
        removals_by_document = materialize_for_application(
            matches.groupBy("place.doc_id", "place.text_hash").agg(
                sort_array(collect_set(removed_line))
                .cast(_REMOVED_SCHEMA)
                .alias("lines")
            )
        )
    return join_on_document_key(
        documents,
        removals_by_document,
        lambda removals: {
            "text": when(removals.isNull(), col("text")).otherwise(
                _remove_lines(removals["lines"]["line"])
            ),
            "removed_lines": coalesce(removals["lines"], array().cast(_REMOVED_SCHEMA)),
        },
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per line, with its location (``place``: document key and line number) and ``content``."""
    lines = documents.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "content")
    )
    return lines.select(struct(*DOCUMENT_KEY, "line").alias("place"), "content")


def _pieces(line: Column) -> Column:
    """Split a line into lowercase tokens. Leading, trailing or repeated whitespace yields empty strings.

    Splitting on a single character avoids regex matching, so other (rare) whitespace is first normalized to spaces.
    """
    has_other_whitespace = reduce(
        or_, (line.contains(char) for char in _OTHER_WHITESPACE)
    )
    normalized = when(
        has_other_whitespace,
        translate(line, _OTHER_WHITESPACE, " " * len(_OTHER_WHITESPACE)),
    ).otherwise(line)
    return split(lower(normalized), " ")


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines in ``text``, bound as a lambda argument so the split runs only once."""
    return transform(array(split("text", "\n")), func)[0]


def _remove_lines(line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        retained_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return transform(retained_numbers, lambda n: lines[n])

    return array_join(_apply_to_lines(filter_lines), "\n")


def _build_rarity_sort_key(
    documents: DataFrame, num_buckets: int
) -> Callable[[Column], Column]:
    """Return a function mapping a token hash to a sort key: its bucket's log count, then 56 bits of the hash."""

    def get_bucket(token_hash: Column) -> Column:
        return token_hash.bitwiseAND(lit(num_buckets - 1).cast("bigint"))

    tokens = (
        _explode_lines(documents)
        .select(explode(_pieces(col("content"))).alias("token"))
        .filter(col("token") != "")
    )
    bucket_counts = tokens.groupBy(
        get_bucket(xxhash64("token")).alias("bucket")
    ).count()
    # A scalar subquery is sent to tasks as one binary value. A literal would be printed in full in every plan
    # description, which the driver builds repeatedly and retains.
    lookup_table = _levels(bucket_counts, num_buckets).scalar()

    def sort_key(token_hash: Column) -> Column:
        # Spark uses a primitive array sort only if the elements are non-nullable.
        log_count = coalesce(
            lookup_table[get_bucket(token_hash)].cast("bigint"), lit(0).cast("bigint")
        )
        return shiftleft(log_count, 56).bitwiseOR(shiftrightunsigned(token_hash, 8))

    return sort_key


def _levels(bucket_counts: DataFrame, num_buckets: int) -> DataFrame:
    """Build a single-row lookup table: an array with each bucket's log-scaled count, capped at 127."""
    log_count = least(floor(3 * log2("count")), lit(127))
    with session_settings(bucket_counts.sparkSession, _VECTORIZED_AGG_CONF):
        non_empty_buckets = bucket_counts.select(
            col("bucket").cast("int"), log_count.cast("tinyint").alias("level")
        ).toArrow()
    lookup_table = np.zeros(num_buckets, np.int8)
    lookup_table[non_empty_buckets["bucket"].to_numpy()] = non_empty_buckets[
        "level"
    ].to_numpy()
    return bucket_counts.sparkSession.createDataFrame(
        pa.table({"levels": pa.ListArray.from_arrays([0, num_buckets], lookup_table)})
    )


def _dedup_token_sets(
    documents: DataFrame,
    sort_key: Callable[[Column], Column],
    min_percent: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct token set, and every later duplicate paired with that occurrence."""
    hashes = transform(_pieces(col("content")), lambda token: xxhash64(token))
    distinct_hashes = array_remove(array_distinct(hashes), xxhash64(lit("")))
    hashed_lines = _explode_lines(documents).select(
        "place", distinct_hashes.alias("hashes")
    )
    # Referencing the distinct hashes twice keeps them in codegen. Inlined into the transform, they'd be interpreted too.
    keys = sort_array(transform("hashes", sort_key))
    sorted_sets = hashed_lines.select(
        "place", F.size("hashes").alias("size"), keys.alias("keys")
    )
    size = col("size")
    prefix_length = floor(
        size.cast("bigint") * (100 - min_percent) / 100
    ) + _min_shared_tokens(size)
    summaries = sorted_sets.select(
        "place",
        xxhash64("keys").alias("fingerprint"),
        size,
        _parity_bitmap(lambda key: "1L").alias("all_bits"),
        _parity_bitmap(lambda key: f"shiftright({key}, 6) & 1").alias("odd_bits"),
        transform(
            F.slice("keys", 1, prefix_length.cast("int")), lambda key: F.hash(key)
        ).alias("prefix"),
    )
    with staging(
        documents.sparkSession, _DISABLE_DICTIONARY_OPTIONS
    ) as materialize_temp:
        summaries = materialize_temp(summaries).filter(col("size") > 0)
        summaries = summaries.withColumn(
            "even_bits", col("all_bits").bitwiseXOR(col("odd_bits"))
        )
        token_sets = materialize(
            summaries.groupBy(*_SET_SUMMARY_COLUMNS).agg(
                F.min("place").alias("place"),
                count("*").alias("lines"),
                first("prefix").alias("prefix"),
            )
        )
        duplicated_sets = token_sets.filter(col("lines") > 1).select(
            *_SET_SUMMARY_COLUMNS, col("place").alias("match")
        )
        exact_duplicates = summaries.join(
            duplicated_sets, list(_SET_SUMMARY_COLUMNS)
        ).filter(col("match") < col("place"))
        return token_sets, materialize(exact_duplicates.select("place", "match"))


def _parity_bitmap(bit_sql: Callable[[str], str]) -> Column:
    """Build a 64-bit XOR bitmap: each key flips the bit indexed by its low six bits if ``bit_sql`` evaluates to 1."""

    def mask_sql(key: str) -> str:
        return f"shiftleft({bit_sql(key)}, int({key} & 63))"

    unrolled_terms = [
        f"coalesce({mask_sql(f'get(keys, {position})')}, 0L)"
        for position in range(_COMPILED_KEYS)
    ]
    remainder_term = f"aggregate(slice(keys, {_COMPILED_KEYS + 1}, size(keys)), 0L, (bits, key) -> bits ^ {mask_sql('key')})"
    return expr(" ^ ".join([*unrolled_terms, remainder_term]))


def _min_shared_tokens(size: Column) -> Column:
    return floor(size / _TOKENS_PER_EXTRA_MATCH) + 1


def _candidate_filter(min_percent: int) -> Column:
    """Build the join condition for prefix entries ``a`` and ``b``: equal tokens, plus three pruning filters.

    Sets of sizes x and y with similarity at least t share at least t (x + y) / (1 + t) tokens. So they differ in few
    tokens, and each differing bitmap bit implies one (bitmap filter); their sizes are close (length filter); and
    enough tokens follow their first shared ones (positional filter).
    """

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"a.{name}"), col(f"b.{name}")

    total_size = col("a.size").cast("bigint") + col("b.size")
    min_size = least(*column_pair("size")).cast("bigint")
    max_size = greatest(*column_pair("size")).cast("bigint")
    even_distance, odd_distance = (
        bit_count(a.bitwiseXOR(b))
        for a, b in (column_pair("even_bits"), column_pair("odd_bits"))
    )
    return (
        (col("a.token") == col("b.token"))
        & (
            (even_distance + odd_distance) * (100 + min_percent)
            <= total_size * (100 - min_percent)
        )
        & (min_size * 100 >= max_size * min_percent)
        & (
            (least(*column_pair("following")) + _min_shared_tokens(min_size))
            * (100 + min_percent)
            >= total_size * min_percent
        )
    )


def _join_prefix_entries(
    a: DataFrame,
    b: DataFrame,
    min_percent: int,
    extra_condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join prefix entries on ``_candidate_filter`` and ``extra_condition``, skipping null and overflow checks.

    Materialized columns are read back as nullable, although these are never null. A join keeps the ANSI mode it was
    built under, so all other expressions, including the caller's, keep their checks.
    """
    non_null_columns = {
        name: coalesce(name, lit(0))
        for name in (*_SET_SUMMARY_COLUMNS, "token", "following")
    }
    a = a.withColumns(non_null_columns).alias("a")
    b = b.withColumns(non_null_columns).alias("b")
    with session_settings(a.sparkSession, _DISABLE_ANSI_CONF):
        return a.join(b, _candidate_filter(min_percent) & extra_condition, how)


def _find_earlier_matches(
    documents: DataFrame,
    token_sets: DataFrame,
    min_percent: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the location (``place``) of each token set similar to an earlier set, and that of one such ``match``."""
    prefix_entries = token_sets.select(
        *_SET_SUMMARY_COLUMNS, posexplode("prefix").alias("position", "token")
    ).select(
        *_SET_SUMMARY_COLUMNS,
        "token",
        (col("size") - col("position") - 1).alias("following"),
    )
    is_different_set = col("a.fingerprint") != col("b.fingerprint")
    candidates = _join_prefix_entries(
        prefix_entries, prefix_entries, min_percent, is_different_set, "left_semi"
    )
    candidates = materialize(
        candidates.join(
            token_sets.select(*_SET_SUMMARY_COLUMNS, "place"),
            list(_SET_SUMMARY_COLUMNS),
        )
    )
    tokens = materialize(_get_line_tokens(documents, candidates.select("place")))

    other_columns = [
        name for name in candidates.columns if name not in ("token", "place")
    ]
    earliest_per_token = aggregate_for_skew_join(
        candidates, "token", F.min(struct("place", *other_columns)).alias("entry")
    )
    first_pass_matches = materialize(
        _verify_candidates(
            candidates,
            earliest_per_token.select("token", "entry.*"),
            tokens,
            min_percent,
        )
    )
    unmatched = candidates.join(first_pass_matches, "place", "left_anti")
    return first_pass_matches.unionByName(
        _verify_candidates(unmatched, candidates, tokens, min_percent)
    )


def _get_line_tokens(documents: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the distinct tokens of the given lines, space-joined because a string shuffles faster than an array."""
    line_numbers = locations.groupBy("place.doc_id", "place.text_hash").agg(
        collect_set("place.line").alias("numbers")
    )
    selected_lines = _apply_to_lines(
        lambda lines: transform(
            "numbers", lambda n: struct(n.alias("line"), lines[n].alias("content"))
        )
    )
    lines = documents.join(line_numbers, list(DOCUMENT_KEY)).select(
        *DOCUMENT_KEY, inline(selected_lines)
    )
    tokens = array_remove(array_distinct(_pieces(col("content"))), "")
    tokenized_lines = lines.select(
        struct(*DOCUMENT_KEY, "line").alias("place"), tokens.alias("tokens")
    )
    return tokenized_lines.select(
        "place",
        F.size("tokens").alias("size"),
        array_join("tokens", " ").alias("tokens"),
    )


def _verify_candidates(
    probes: DataFrame, references: DataFrame, tokens: DataFrame, min_percent: int
) -> DataFrame:
    """Return the lines in ``probes`` similar to an earlier line in ``references``, each with its earliest ``match``."""
    candidate_pairs = (
        _join_prefix_entries(
            probes, references, min_percent, col("b.place") < col("a.place")
        )
        .groupBy(col("a.place").alias("place"), col("b.place").alias("match"))
        .agg(
            count("*").alias("shared"),
            F.min(least("a.size", "b.size")).alias("smaller"),
        )
        .filter(col("shared") >= _min_shared_tokens(col("smaller")))
    )
    pairs_with_tokens = candidate_pairs.join(tokens, "place").join(
        tokens.toDF("match", "match_size", "match_tokens"), "match"
    )
    overlap = F.size(
        array_intersect(split("tokens", " "), split("match_tokens", " "))
    ).cast("bigint")
    total_size = col("size").cast("bigint") + col("match_size")
    similar_pairs = pairs_with_tokens.filter(
        overlap * (100 + min_percent) >= total_size * min_percent
    )
    return similar_pairs.groupBy("place").agg(F.min("match").alias("match"))
