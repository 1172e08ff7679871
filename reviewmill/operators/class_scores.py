"""Ranking and calibration metrics for multiclass probabilities, which accuracy and F1 do not capture.

A rare class can be ranked well even if it is never the top prediction. Input rows need ``label_idx`` and
``probabilities``, ordered like the model's ``classes``. Rows where either is null are excluded.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    size,
)

from reviewmill.operators.metrics import evaluate

CONFIDENCE_BINS = 10

# Probabilities are clipped to this minimum when computing log loss, as in MLlib's evaluator.
MIN_PROBABILITY = 1e-15


def one_vs_rest_auc(scored: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Compute the exact one-vs-rest ``auc_roc`` for each of the model's classes.

    The AUC is null for a class with no positive rows or no negative rows.
    """
    exploded = _select_valid_predictions(scored).select(
        "label_idx", posexplode("probabilities").alias("position", "probability")
    )
    probability = col("probability")
    positive_class = lit(list(classes))[col("position")]
    # Probabilities cluster near 0 and 1. Log odds preserve their order and spread them across the ranges being ranked.
    log_odds = _clipped_log(probability, sys.float_info.min) - _clipped_log(
        1 - probability, sys.float_info.min
    )
    binarized = exploded.select(
        positive_class.alias("candidate"),
        (col("label_idx") == positive_class).cast("int").alias("label_idx"),
        log_odds.alias("margin"),
        (probability > 0.5).cast("double").alias("prediction"),
    )
    return evaluate(binarized, ["candidate"]).select(
        col("candidate").alias("label_idx"), "auc_roc"
    )


def class_losses(scored: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Compute ``n_rows``, ``log_loss``, ``brier_score`` and ``mean_rank`` for each true class.

    The most probable class has rank 1, and ties share the best rank. A class unknown to the model has probability 0
    and ranks last.
    """
    class_index = array_position(lit(list(classes)), col("label_idx")).cast("int") - 1
    predictions = _select_valid_predictions(scored).withColumn(
        "own", get("probabilities", class_index)
    )
    true_class_prob = coalesce("own", lit(0.0))
    sum_of_squares = aggregate("probabilities", lit(0.0), lambda acc, p: acc + p * p)
    higher_probs = F.filter(
        "probabilities", lambda p: col("own").isNull() | (p > true_class_prob)
    )
    return predictions.groupBy("label_idx").agg(
        count("*").alias("n_rows"),
        avg(-_clipped_log(true_class_prob, MIN_PROBABILITY)).alias("log_loss"),
        avg(sum_of_squares - 2 * true_class_prob + 1).alias("brier_score"),
        avg(size(higher_probs) + 1).alias("mean_rank"),
    )


def class_report(scored: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Join ``class_losses`` and ``one_vs_rest_auc`` for every class in the data or the model. Scans the input twice."""
    report = class_losses(scored, classes).join(
        one_vs_rest_auc(scored, classes), "label_idx", "full"
    )
    return report.fillna(0, ["n_rows"])


def reliability(scored: DataFrame, bins: int = CONFIDENCE_BINS) -> DataFrame:
    """Compute a calibration curve comparing ``prediction`` accuracy with model confidence in equal-width bins.

    Returns ``n_rows``, ``mean_confidence`` and ``accuracy`` for each non-empty, zero-based ``confidence_bin``. The last
    bin includes a confidence of 1.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    confidence = array_max("probabilities")
    bin_index = least(floor(confidence * bins), lit(bins - 1)).cast("int")
    binned = _select_valid_predictions(scored, "prediction").groupBy(
        bin_index.alias("confidence_bin")
    )
    return binned.agg(
        count("*").alias("n_rows"),
        avg(confidence).alias("mean_confidence"),
        avg((col("prediction") == col("label_idx")).cast("double")).alias("accuracy"),
    )


def _select_valid_predictions(scored: DataFrame, *extra_cols: str) -> DataFrame:
    return scored.select("label_idx", "probabilities", *extra_cols).dropna(
        subset=["label_idx", "probabilities"]
    )


def _clipped_log(value: Column, min_value: float) -> Column:
    return log(greatest(value, lit(min_value)))
