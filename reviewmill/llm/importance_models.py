"""Persist and incrementally update importance resampling models, so that a corpus is counted only once.

Fitting takes two passes over the corpus and computing weights takes one. Bucket totals are additive, and the corpus
totals do not depend on the target, so a saved model can add a new crawl or switch targets by counting only the new data.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewmill.llm.resampling import HeadVocabulary, ImportanceModel, fit_importance

_TOTALS_FIELDS = ("corpus_totals", "target_totals")
_HEAD_ARRAY_FIELDS = ("checksums", "states", "pair_keys", "pair_buckets")


def extend(model: ImportanceModel, documents: DataFrame) -> ImportanceModel:
    """Return the model with ``documents`` added to its corpus totals. Documents already counted are counted again."""
    return replace(
        model,
        corpus_totals=model.corpus_totals + _compute_bucket_totals(model, documents),
    )


def refit_target(model: ImportanceModel, target: DataFrame) -> ImportanceModel:
    """Return the model with its target totals recomputed from ``target``, which may be empty."""
    return replace(model, target_totals=_compute_bucket_totals(model, target))


def save(spark: SparkSession, model: ImportanceModel, path: str) -> None:
    """Write a model to a new directory as one Parquet row, sized only by the bucket count and head vocabulary."""
    head = model.head.value
    arrays = {name: getattr(model, name) for name in _TOTALS_FIELDS} | {
        name: head[name] for name in _HEAD_ARRAY_FIELDS
    }
    columns = {
        name: pa.array([values], pa.list_(pa.int64()))
        for name, values in arrays.items()
    }
    words = pa.array(
        [sorted(head["numbers"], key=head["numbers"].get)], pa.list_(pa.binary())
    )
    spark.createDataFrame(pa.table({"words": words, **columns})).write.parquet(path)


def load(spark: SparkSession, path: str) -> ImportanceModel:
    """Load a model written by ``save`` in any Spark session."""
    table = spark.read.parquet(path).toArrow()

    def read_array(name: str) -> np.ndarray:
        return table[name][0].values.to_numpy()

    word_to_id = {
        word: word_id for word_id, word in enumerate(table["words"][0].as_py())
    }
    totals = {name: read_array(name) for name in _TOTALS_FIELDS}
    head = HeadVocabulary(
        len(totals["corpus_totals"]),
        word_to_id,
        **{name: read_array(name) for name in _HEAD_ARRAY_FIELDS},
    )
    return ImportanceModel(spark.sparkContext.broadcast(vars(head)), **totals)


def _compute_bucket_totals(model: ImportanceModel, df: DataFrame) -> np.ndarray:
    return fit_importance(
        df, df.limit(0), HeadVocabulary(**model.head.value)
    ).corpus_totals
