"""Shared training utilities for the document classifiers: holdout split, bounded sampling and an optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, shiftrightunsigned

FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout fold (one in ``FOLDS``). Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % FOLDS == 0, lit(False))


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").select("doc_id", "label")


def bounded_sample(
    df: DataFrame, row_count: int, limit: int, sample_hash: Column
) -> DataFrame:
    """Sample the ``limit`` rows with the lowest 64-bit ``sample_hash`` out of ``row_count`` rows, in hash order.

    The pre-filter keeps each task from sending its own top ``limit`` rows, whose total would grow with the task count.
    """
    hash_fraction = shiftrightunsigned(sample_hash, 11) / 2**53
    return (
        df.filter(hash_fraction * row_count < 1.5 * limit + 32)
        .orderBy(hash_fraction)
        .limit(limit)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Adagrad:
    """Updates an array in place, with per-element learning rates that decay as squared gradients accumulate."""

    def __init__(self, values: np.ndarray, rate: float, damping: float = 1e-6):
        self._values, self._rate = values, rate
        self._squares = np.full_like(values, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient**2
        self._values[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])
