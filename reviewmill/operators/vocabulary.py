"""Vocabulary reports for hashed features: frequent tokens, hash collisions and the most influential tokens.

Token counts are always partially aggregated before the shuffle, so a token that appears in most
reviews does not become a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from reviewmill.config import TrainingParams
from reviewmill.functions.measures import total
from reviewmill.functions.vectors import vector_indices, value_sum
from reviewmill.operators.classifier import SentimentModel
from reviewmill.operators.features import Featurizer, SlotWeights, explode_sparse_vector

NUM_TOP_TERMS = 50
NUM_STRONGEST_TERMS = 25

# 2^14 HyperLogLog registers give a standard error below 1% at 8 KB per sketch.
SKETCH_LOG_SIZE = 14


def top_terms(
    labelled: DataFrame, featurizer: Featurizer, n: int = NUM_TOP_TERMS
) -> DataFrame:
    """Return the top ``n`` tokens per class by document frequency, with their total occurrences."""
    terms = col("terms")
    tokenized = _with_terms(labelled, featurizer).withColumn(
        "n_terms", array_size(terms)
    )
    # Append each row's distinct tokens to its tokens, so one pass counts both occurrences and document frequency.
    exploded = tokenized.select(
        "label_idx", "n_terms", posexplode(concat(terms, array_distinct(terms)))
    )
    is_occurrence = col("pos") < col("n_terms")
    counts = exploded.groupBy("label_idx", col("col").alias("token")).agg(
        count_if(~is_occurrence).alias("n_rows"),
        count_if(is_occurrence).alias("n_occurrences"),
    )
    ranked = _top_n_per_group(counts, "label_idx", desc("n_rows"), n)
    return ranked.select("label_idx", "term_rank", "token", "n_rows", "n_occurrences")


def strongest_terms(
    rows: DataFrame,
    model: SentimentModel,
    n: int = NUM_STRONGEST_TERMS,
    min_doc_freq: int = TrainingParams.min_doc_freq,
) -> DataFrame:
    """Return the top ``n`` positive and negative tokens by weight, among those in at least ``min_doc_freq`` rows."""
    featurizer = model.featurizer
    tokens = rows.select(
        explode(array_distinct(featurizer.terms(col("review")))).alias("token")
    )
    candidates = (
        tokens.groupBy("token")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") >= min_doc_freq)
    )
    weighted = model.token_weights.scale(
        featurizer.hash_terms(candidates, array("token")), "term_counts", "weighted"
    )
    # Emitting the weight from a generator stops its filter from being pushed below the aggregation,
    # where it would hash every occurrence of a token instead of each candidate once.
    entries = explode_sparse_vector(
        weighted, "weighted", keep=["token", "n_rows"]
    ).withColumnRenamed("value", "weight")

    weight = col("weight")
    with_direction = entries.filter(weight != 0).withColumn(
        "direction", when(weight > 0, "positive").otherwise("negative")
    )
    ranked = _top_n_per_group(with_direction, "direction", F.abs(weight).desc(), n)
    return ranked.select("direction", "term_rank", "token", "weight", "n_rows")


def slot_collisions(rows: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return the hash slots shared by multiple distinct tokens, each with its most frequent token."""
    token_counts = (
        rows.select(explode(featurizer.terms(col("review"))).alias("token"))
        .groupBy("token")
        .count()
    )
    return (
        featurizer.with_slot(token_counts)
        .groupBy("slot")
        .agg(
            count("*").alias("n_distinct_tokens"),
            F.sum("count").alias("n_occurrences"),
            min_by("token", struct(-col("count"), "token")).alias("top_token"),
            F.max("count").alias("top_occurrences"),
        )
        .filter(col("n_distinct_tokens") > 1)
    )


def vocabulary_size(rows: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return the exact token count and approximate distinct token and slot counts, without shuffling tokens."""
    hashed = featurizer.hash_terms(_with_terms(rows, featurizer), col("terms"))
    # A row never has more slots than tokens, so zipping pads only the slots with nulls.
    pairs = arrays_zip("terms", vector_indices(col("term_counts"))).cast(
        "array<struct<token:string,slot:int>>"
    )
    token = col("token")

    def estimate_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_LOG_SIZE))

    # The HLL sketch ignores empty strings, so hash each token first.
    return hashed.select(inline(pairs)).agg(
        count("*").alias("n_tokens"),
        estimate_distinct(xxhash64(token)).alias("distinct_tokens"),
        estimate_distinct(col("slot")).alias("distinct_slots"),
    )


def feature_coverage(hashed: DataFrame, idf: SlotWeights) -> DataFrame:
    """Per class, count unknown tokens (in slots given no weight in training) and rows with no known tokens."""
    masked = idf.indicator().scale(hashed, "term_counts", "known_counts")
    token_counts = masked.select(
        "label_idx",
        value_sum(col("term_counts")).cast("bigint").alias("n_all"),
        value_sum(col("known_counts")).cast("bigint").alias("n_known"),
    )
    return token_counts.groupBy("label_idx").agg(
        count("*").alias("n_rows"),
        total(col("n_all")).alias("n_tokens"),
        total(col("n_all") - col("n_known")).alias("n_unknown_tokens"),
        count_if(col("n_known") == 0).alias("n_rows_without_known"),
    )


def _with_terms(rows: DataFrame, featurizer: Featurizer) -> DataFrame:
    return rows.withColumn("terms", featurizer.terms(col("review")))


def _top_n_per_group(
    tokens: DataFrame, group_col: str, order_by: Column, n: int
) -> DataFrame:
    """Keep the top ``n`` tokens per group. Spark pushes the limit down, shuffling only ``n`` per task and group."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(order_by, "token"))
    return tokens.withColumn("term_rank", rank).filter(col("term_rank") <= n)
