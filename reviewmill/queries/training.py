"""Model training queries. Iterative fitting has no SQL equivalent, so the tests verify it against NumPy."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import StructType

from reviewmill.config import TrainingParams
from reviewmill.functions.measures import sigmoid
from reviewmill.operators.classifier import (
    INTERCEPT_SLOT,
    Fit,
    LabelError,
    predicted_class,
    train_classifier,
    add_margin_columns,
)
from reviewmill.operators.layers import RAW_PAIR_COLUMNS
from reviewmill.operators.serving import deduplicate_reviews
from reviewmill.plans import training, tuning
from reviewmill.plans.chain import get_model_registry
from reviewmill.plans.layers import read_layer, write_gold_from_raw
from reviewmill.plans.runs import (
    METRIC_COLUMNS,
    PARAM_COLUMNS,
    ActiveRun,
    read_run_history,
    tracking,
)
from reviewmill.plans.scoring import RESPONSES_TABLE, serve_requests
from reviewmill.runtime import create_local_dataframe
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.requests import parse_response
from reviewmill.sources.warehouse import Warehouse

SWEEP_GRID = tuple(
    TrainingParams(num_features=num_features, reg_param=reg_param)
    for num_features in (16384, 262144)
    for reg_param in (0.01, 0.1, 1.0)
)

PENALTY_GRID = tuple(
    TrainingParams(reg_param=reg_param) for reg_param in (0.01, 0.1, 1.0)
)

# The L1 solver needs more iterations than the L2 solver.
SPARSE_MODEL_PARAMS = TrainingParams(elastic_net=0.5, max_iter=30)

# The multiclass model stores one coefficient vector per rating (up to five), so it uses fewer features.
RATINGS = (1, 2, 3, 4, 5)
RATING_PARAMS = TrainingParams(num_features=65536)


def train_evaluate_register(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the gold train split, evaluate on the test split, register the model and return the logged run."""
    inputs = InputTables(spark, folder)
    warehouse = _create_gold_warehouse(spark, inputs.raw_splits())
    training.train_evaluate_register(
        warehouse, get_model_registry(warehouse), inputs.featurizer()
    )
    return read_run_history(warehouse).select(
        "run_name", *PARAM_COLUMNS, "n_train", "n_test", *METRIC_COLUMNS
    )


def rating_probability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train a multiclass model on ratings 1 to 5 and return per-class losses and ROC AUC on the test split."""
    inputs = InputTables(spark, folder)
    warehouse = _create_gold_warehouse(spark, inputs.raw_splits())
    registry = get_model_registry(warehouse)
    is_rating = col("label").isin(*RATINGS)
    gold = read_layer(warehouse, "gold")
    train_df, test_df = (
        df.filter(is_rating).select("review", "label_idx") for df in gold.values()
    )
    training.train_evaluate_multiclass(
        warehouse, registry, train_df, test_df, inputs.featurizer(), RATING_PARAMS
    )
    training.evaluate_probabilities(warehouse, registry, test_df)
    return warehouse.read(training.PROBABILITIES_TABLE)


def training_run_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Train twice and return the run history. The first run fails on out-of-range labels; the second drops them."""
    inputs = InputTables(spark, folder)
    warehouse = _create_gold_warehouse(spark, inputs.raw_splits())
    featurizer = inputs.featurizer()
    attempts = []
    for attempt, strict_labels in enumerate((True, False), 1):
        run = ActiveRun(f"attempt_{attempt}", TrainingParams())
        with suppress(LabelError), tracking(warehouse, [run]):
            logged_run = (
                read_run_history(warehouse).filter(col("run_id") == run.run_id).first()
            )
            attempts.append(
                {
                    "run_id": run.run_id,
                    "attempt": attempt,
                    "status_before_fit": logged_run.status,
                }
            )
            training.complete_run(
                warehouse, get_model_registry(warehouse), run, featurizer, strict_labels
            )
    attempts_df = create_local_dataframe(
        spark,
        attempts,
        StructType.fromDDL("run_id string, attempt int, status_before_fit string"),
    )
    result_columns = (
        "status",
        *PARAM_COLUMNS,
        "model_version",
        *METRIC_COLUMNS,
        "error",
    )
    return (
        read_run_history(warehouse)
        .join(attempts_df, "run_id")
        .select("attempt", "status_before_fit", *result_columns)
    )


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDF and coefficient of each feature slot the default model uses, with the intercept as slot -1."""
    return _fit_on_train_split(InputTables(spark, folder)).model.coefficient_table(
        spark
    )


def elastic_net_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nonzero coefficients of an elastic net model (L1 ratio 0.5), with the intercept as slot -1."""
    coefficients = _fit_on_train_split(
        InputTables(spark, folder), SPARSE_MODEL_PARAMS
    ).model.coefficient_table(spark)
    return coefficients.filter(
        (col("coefficient") != 0) | (col("slot") == INTERCEPT_SLOT)
    ).drop("idf")


def logistic_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training objective after each iteration, for checking convergence."""
    history = _fit_on_train_split(InputTables(spark, folder)).objective_history
    rows = [
        {"iteration": iteration, "objective": objective}
        for iteration, objective in enumerate(history)
    ]
    return create_local_dataframe(
        spark, rows, StructType.fromDDL("iteration int, objective double")
    )


def predict_test_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default model and return the margin, probability and predicted class of each test review."""
    inputs = InputTables(spark, folder)
    return _fit_on_train_split(inputs).model.predict(inputs.labelled("test"))


def saved_model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Train and register a model, then score the new reviews with both the in-memory and the reloaded model."""
    inputs = InputTables(spark, folder)
    warehouse = _create_gold_warehouse(spark, {"train": inputs.raw("train")})
    fit_result, version = training.train_and_register(
        warehouse, get_model_registry(warehouse), inputs.featurizer()
    )
    models = {
        "reloaded": get_model_registry(warehouse).load(version).model,
        "live": fit_result.model,
    }
    return deduplicate_reviews(
        add_margin_columns(inputs.table("new_reviews"), models), *models
    ).select(
        "review_id",
        sigmoid(col("reloaded")).alias("probability"),
        sigmoid(col("live")).alias("live_probability"),
        predicted_class(col("reloaded")).alias("prediction"),
    )


def train_then_serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Train and register a model, serve the logged requests with it and return one row per scored record."""
    inputs = InputTables(spark, folder)
    warehouse = _create_gold_warehouse(spark, {"train": inputs.raw("train")})
    training.train_and_register(
        warehouse, get_model_registry(warehouse), inputs.featurizer()
    )
    serve_requests(
        warehouse, get_model_registry(warehouse), inputs.table("scoring_requests")
    )
    predictions = posexplode(parse_response(col("response"))).alias(
        "record_pos", "prediction"
    )
    return warehouse.read(RESPONSES_TABLE).select("request_id", predictions)


def parameter_sweep_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep two hash sizes and three regularization strengths, and return the test metrics from the run history."""
    inputs = InputTables(spark, folder)
    warehouse = _create_gold_warehouse(spark, inputs.raw_splits())
    training.run_parameter_sweep(warehouse, inputs.featurizer(), SWEEP_GRID)
    return read_run_history(warehouse).select(
        "num_features", "reg_param", "n_weighted_slots", *METRIC_COLUMNS
    )


def cross_validate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean 3-fold ROC AUC on the train split for three ``reg_param`` values, and test accuracy for the best."""
    inputs = InputTables(spark, folder)
    warehouse = _create_gold_warehouse(spark, inputs.raw_splits())
    best_run = tuning.cross_validate(
        warehouse, get_model_registry(warehouse), PENALTY_GRID, inputs.featurizer()
    ).run
    accuracy = (
        when(col("is_best"), best_run.metrics.test_accuracy)
        .cast("double")
        .alias("test_accuracy")
    )
    return warehouse.read(tuning.RESULTS_TABLE).select(
        "reg_param", "n_train", "mean_auc_roc", "is_best", accuracy
    )


def retrain_and_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with the labelled new reviews added, and compare the metrics with those of the serving model.

    The new version is registered in a copy of the registry, so the input folder is not modified.
    """
    inputs = InputTables(spark, folder)
    extended_train_df = inputs.raw("train").unionByName(
        inputs.table("new_reviews").select(*RAW_PAIR_COLUMNS)
    )
    warehouse = _create_gold_warehouse(
        spark, {"train": extended_train_df, "test": inputs.raw("test")}
    )
    registry = inputs.registry().copy_to(get_model_registry(warehouse).folder)
    metrics = training.retrain(
        warehouse, registry, run_name="retrained_with_new_reviews"
    )
    rows = [
        {
            "model_version": version,
            "is_new": version == max(metrics),
            **asdict(metrics[version]),
        }
        for version in metrics
    ]
    columns = [
        "model_version bigint, is_new boolean, n_test bigint",
        *(f"{name} double" for name in METRIC_COLUMNS),
    ]
    return create_local_dataframe(spark, rows, StructType.fromDDL(", ".join(columns)))


def _fit_on_train_split(
    inputs: InputTables, params: TrainingParams = TrainingParams()
) -> Fit:
    return train_classifier(inputs.labelled("train"), params, inputs.featurizer())


def _create_gold_warehouse(
    spark: SparkSession, raw_splits: dict[str, DataFrame]
) -> Warehouse:
    warehouse = Warehouse.fresh(spark, "training")
    write_gold_from_raw(warehouse, raw_splits)
    return warehouse
