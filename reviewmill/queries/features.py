"""Queries for each stage of TF-IDF feature extraction, plus vocabulary diagnostics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, posexplode

from reviewmill.functions import text
from reviewmill.functions.vectors import l2_norm, nonzero_count, value_sum
from reviewmill.operators import vocabulary
from reviewmill.operators.features import (
    Featurizer,
    SlotWeights,
    apply_idf,
    fit_idf,
    compute_idf_table,
    explode_sparse_vector,
)
from reviewmill.operators.layers import summarize_per_split
from reviewmill.operators.serving import select_distinct_texts
from reviewmill.plans.training import FEATURES_TABLE, write_features
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.warehouse import Warehouse


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens of each new review with their positions, before stop word removal."""
    tokens = posexplode(text.tokenize(col("review"))).alias("token_pos", "token")
    return _read_new_review_texts(InputTables(spark, folder)).select(
        "review_id", tokens
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove stop words from each new review and count the tokens kept and removed."""
    inputs = InputTables(spark, folder)
    tokenized = _read_new_review_texts(inputs).withColumn(
        "tokens", text.tokenize(col("review"))
    )
    filtered = tokenized.withColumn(
        "kept", text.remove_stop_words(col("tokens"), inputs.featurizer().stop_words)
    )
    return filtered.select(
        "review_id",
        array_join("kept", " ").alias("filtered_text"),
        array_size("kept").alias("n_kept"),
        (array_size("tokens") - array_size("kept")).alias("n_removed"),
    )


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term-count vector of each new review, exploded to one row per non-zero hash slot."""
    inputs = InputTables(spark, folder)
    entries = explode_sparse_vector(
        inputs.featurizer().count_terms(_read_new_review_texts(inputs)),
        "term_counts",
        keep=["review_id"],
    )
    return entries.select(
        "review_id", "slot", col("value").cast("int").alias("term_count")
    )


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document frequency and IDF weight of each hash slot in the training data."""
    inputs = InputTables(spark, folder)
    return compute_idf_table(inputs.featurizer().count_terms(inputs.labelled("train")))


def tfidf_train_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the TF-IDF vector of each training row and return its non-zero count, sum and L2 norm."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.fresh(spark, "features")
    write_features(warehouse, inputs.labelled("train"), inputs.featurizer())
    features = col("features")
    return warehouse.read(FEATURES_TABLE).select(
        "review",
        "label_idx",
        nonzero_count(features).alias("n_nonzero"),
        value_sum(features).alias("value_sum"),
        l2_norm(features).alias("l2_norm"),
    )


def tfidf_new_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero TF-IDF values of each new review, using IDF weights fitted on the training data."""
    inputs = InputTables(spark, folder)
    featurizer = inputs.featurizer()
    tfidf_df = apply_idf(
        featurizer.count_terms(_read_new_review_texts(inputs)),
        _fit_train_idf(inputs, featurizer),
    )
    entries = explode_sparse_vector(tfidf_df, "features", keep=["review_id"])
    return entries.filter(col("value") != 0).withColumnRenamed("value", "tfidf")


def held_out_feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per class, the test tokens the model ignores because their training document frequency is too low."""
    inputs = InputTables(spark, folder)
    featurizer = inputs.featurizer()
    return vocabulary.feature_coverage(
        featurizer.count_terms(inputs.labelled("test")),
        _fit_train_idf(inputs, featurizer),
    )


def top_terms_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 tokens of each class by document frequency in the training data."""
    inputs = InputTables(spark, folder)
    return vocabulary.top_terms(inputs.labelled("train"), inputs.featurizer())


def slot_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hash slots where distinct training tokens collide."""
    inputs = InputTables(spark, folder)
    return vocabulary.slot_collisions(inputs.labelled("train"), inputs.featurizer())


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct tokens and occupied slots per split, to check that the hash space is large enough."""
    inputs = InputTables(spark, folder)
    return summarize_per_split(
        inputs.gold_splits(),
        partial(vocabulary.vocabulary_size, featurizer=inputs.featurizer()),
    )


def strongest_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training tokens with the largest positive and negative weights in the serving model."""
    inputs = InputTables(spark, folder)
    return vocabulary.strongest_terms(inputs.gold("train"), inputs.model_in_service())


def _read_new_review_texts(inputs: InputTables) -> DataFrame:
    return select_distinct_texts(inputs.table("new_reviews"))


def _fit_train_idf(inputs: InputTables, featurizer: Featurizer) -> SlotWeights:
    return fit_idf(
        featurizer.count_terms(inputs.labelled("train")), featurizer.num_features
    )
