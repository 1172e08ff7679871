"""Convert text to sparse TF-IDF vectors by hashing tokens into a fixed number of slots (hash buckets).

Feature hashing needs no vocabulary and bounds the number of learned weights by the number of slots. This
keeps the weights small enough to hold on the driver and serialize with each task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    log,
    when,
)

from reviewmill.config import DEFAULT_NUM_FEATURES, MAX_NUM_FEATURES, TrainingParams
from reviewmill.functions.slots import packed_slots
from reviewmill.functions.text import empty_token_array, remove_stop_words, tokenize
from reviewmill.functions.vectors import entries_of, vector_indices

MAX_STOP_WORDS = 100_000

# Dense vectors are faster to index but larger to serialize. Use them when over this fraction of slots has a weight.
MIN_DENSE_FRACTION = 1 / 8


def english_stop_words() -> list[str]:
    """Return MLlib's English stop words. They include negations, so "not good" has the same features as "good"."""
    return StopWordsRemover.loadDefaultStopWords("english")


@dataclass(frozen=True)
class Featurizer:
    """Converts text to token counts per slot. It is stateless and needs no fitting."""

    stop_words: Sequence[str] = field(default_factory=english_stop_words, repr=False)
    num_features: int = DEFAULT_NUM_FEATURES

    def __post_init__(self) -> None:
        if not 0 < self.num_features <= MAX_NUM_FEATURES:
            raise ValueError(f"num_features must be between 1 and {MAX_NUM_FEATURES}")
        if len(self.stop_words) > MAX_STOP_WORDS:
            raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
        object.__setattr__(self, "stop_words", tuple(sorted(self.stop_words)))

    @classmethod
    def from_table(
        cls, stop_words_df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES
    ) -> Featurizer:
        """Build a featurizer with stop words from the ``word`` column. An oversized list is rejected, not truncated."""
        return cls(
            [row.word for row in stop_words_df.select("word").take(MAX_STOP_WORDS + 1)],
            num_features,
        )

    def with_width(self, num_features: int) -> Featurizer:
        return replace(self, num_features=num_features)

    def terms(self, text: Column) -> Column:
        """Tokenize the text and remove stop words."""
        return remove_stop_words(tokenize(text), self.stop_words)

    def hash_terms(
        self, df: DataFrame, terms: Column, output_col: str = "term_counts"
    ) -> DataFrame:
        """Add a hashed term-frequency vector for an array of tokens. A null array produces an empty vector."""
        hashing_tf = HashingTF(
            inputCol="_terms", outputCol=output_col, numFeatures=self.num_features
        )
        return hashing_tf.transform(
            df.withColumn("_terms", coalesce(terms, empty_token_array()))
        ).drop("_terms")

    def count_terms(
        self, df: DataFrame, text_col: str = "review", output_col: str = "term_counts"
    ) -> DataFrame:
        """Add a hashed term-frequency vector for a text column."""
        return self.hash_terms(df, self.terms(col(text_col)), output_col)

    def packed_slots(self, text: Column) -> Column:
        """Pack the slots that ``count_terms`` counts into one binary value. Uses far less CPU on large tables."""
        return packed_slots(text, self.stop_words, self.num_features)

    def with_slot(self, tokens_df: DataFrame) -> DataFrame:
        """Add the ``slot`` that each ``token`` hashes to."""
        hashed_df = self.hash_terms(tokens_df, array("token"), "_counts")
        return hashed_df.withColumn("slot", vector_indices(col("_counts"))[0]).drop(
            "_counts"
        )


@dataclass(frozen=True, eq=False)
class SlotWeights:
    """Sparse per-slot weights, stored as ascending slot indices and their values. All other slots have weight 0."""

    num_features: int
    slots: np.ndarray
    values: np.ndarray

    def scale(self, df: DataFrame, vector_col: str, output_col: str) -> DataFrame:
        """Add the element-wise product of a vector column and the weights, without a join or shuffle."""
        sparse_weights = SparseVector(self.num_features, self.slots, self.values)
        is_dense = len(self.slots) > self.num_features * MIN_DENSE_FRACTION
        weights = DenseVector(sparse_weights.toArray()) if is_dense else sparse_weights
        return ElementwiseProduct(
            scalingVec=weights, inputCol=vector_col, outputCol=output_col
        ).transform(df)

    def indicator(self) -> SlotWeights:
        """Return a copy with every stored weight set to 1."""
        return replace(self, values=np.ones(len(self.slots)))


def explode_sparse_vector(
    df: DataFrame, vector_col: str, keep: Sequence[str]
) -> DataFrame:
    """Explode a sparse vector into one row per stored entry, with the ``keep`` columns, ``slot`` and ``value``."""
    return df.select(*keep, inline(entries_of(col(vector_col))))


def compute_idf_table(
    counted: DataFrame, min_doc_freq: int = TrainingParams.min_doc_freq
) -> DataFrame:
    """Return ``slot, doc_freq, idf`` for every slot that occurs in the ``term_counts`` column.

    The IDF is ``ln((n_rows + 1) / (doc_freq + 1))``, or 0 for a slot in fewer than ``min_doc_freq`` rows.
    """
    n_rows = counted.agg(count("*")).scalar()
    slots_df = counted.select(explode(vector_indices(col("term_counts"))).alias("slot"))
    doc_freq = col("doc_freq")
    idf = when(doc_freq >= min_doc_freq, log((n_rows + 1) / (doc_freq + 1))).otherwise(
        0.0
    )
    return (
        slots_df.groupBy("slot")
        .agg(count("*").alias("doc_freq"))
        .withColumn("idf", idf)
    )


def fit_idf(
    counted: DataFrame,
    num_features: int,
    min_doc_freq: int = TrainingParams.min_doc_freq,
) -> SlotWeights:
    """Fit IDF weights for the slots that occur in at least ``min_doc_freq`` rows."""
    frequent_df = compute_idf_table(counted, min_doc_freq).filter(
        col("doc_freq") >= min_doc_freq
    )
    idf_table = frequent_df.select("slot", "idf").toArrow().sort_by("slot")
    return SlotWeights(
        num_features, idf_table["slot"].to_numpy(), idf_table["idf"].to_numpy()
    )


def apply_idf(counted: DataFrame, idf: SlotWeights) -> DataFrame:
    """Add a ``features`` column of term counts scaled by the IDF weights, without normalization."""
    return idf.scale(counted, "term_counts", "features")
