"""Evaluation queries for the registered models on the cleaned test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import metrics
from reviewmill.operators.layers import select_training
from reviewmill.plans.runs import (
    METRIC_COLUMNS,
    PARAM_COLUMNS,
    log_registered_versions,
    read_run_history,
)
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.warehouse import Warehouse


def score_test_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving model's margin, probability and predicted class for each test row."""
    return _score_test_split(spark, folder)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count test rows by true and predicted class."""
    return metrics.confusion_matrix(_score_test_split(spark, folder))


def accuracy_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and F1 weighted by class size."""
    return metrics.accuracy_and_f1(_score_test_split(spark, folder))


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for each class."""
    return metrics.per_class_metrics(_score_test_split(spark, folder))


def auc_roc_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.evaluate(_score_test_split(spark, folder)).select(
        "n_positive", "n_negative", "auc_roc"
    )


def auc_roc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC using 1,000 points per class, which avoids shuffling the scores."""
    return metrics.binned_auc(_score_test_split(spark, folder))


def roc_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return confusion counts at decision thresholds from 5% to 95%, for choosing an operating point."""
    return metrics.roc_by_threshold(_score_test_split(spark, folder))


def errors_by_length_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return error counts and accuracy by review length bucket."""
    return metrics.count_errors_by(
        _score_test_split(spark, folder, keep=["length_bucket"]), "length_bucket"
    )


def misclassified_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return all misclassified test rows."""
    return metrics.filter_misclassified(_score_test_split(spark, folder)).select(
        "review", "label_idx", "prediction"
    )


def prediction_and_error_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample ten predictions and ten errors for manual inspection."""
    return metrics.sample_predictions_and_errors(_score_test_split(spark, folder))


def run_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every registered version, append the results to a new run history, and return it."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.fresh(spark, "history")
    log_registered_versions(warehouse, inputs.registry(), inputs.labelled("test"))
    return read_run_history(warehouse).select(
        "model_version", "run_name", *PARAM_COLUMNS, *METRIC_COLUMNS
    )


def _score_test_split(
    spark: SparkSession, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    inputs = InputTables(spark, folder)
    return inputs.model_in_service().predict(select_training(inputs.gold("test"), keep))
