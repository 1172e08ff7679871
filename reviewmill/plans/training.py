"""Train classifiers on the gold train table and evaluate them on the gold test table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reviewmill.config import DEFAULT_RUN_NAME, TrainingParams, layer_table
from reviewmill.operators import class_scores, metrics
from reviewmill.operators.classifier import (
    MAX_CONCURRENT_FITS,
    Fit,
    check_binary_labels,
    predict_per_model,
    train_classifier,
    train_classifiers,
)
from reviewmill.operators.features import Featurizer, apply_idf, fit_idf
from reviewmill.operators.layers import select_training
from reviewmill.operators.multiclass import (
    MulticlassFitResult,
    MulticlassModel,
    train_multiclass,
)
from reviewmill.plans.runs import (
    HeldOutMetrics,
    ActiveRun,
    Run,
    evaluate_models,
    compute_held_out_metrics,
    log_runs,
    tracking,
)
from reviewmill.runtime import (
    cached,
    create_local_dataframe,
    log,
    report,
    run_concurrently,
    log_all_rows,
)
from reviewmill.sources.registry import ModelRegistry
from reviewmill.sources.storage import scratch_table
from reviewmill.sources.warehouse import Warehouse

FEATURES_TABLE = "features_train"
CONFUSION_TABLE = "multiclass_confusion"
CLASSES_TABLE = "multiclass_classes"
PROBABILITIES_TABLE = "multiclass_probabilities"
RELIABILITY_TABLE = "multiclass_reliability"

# Placeholder version for a model that has not been registered yet.
_CANDIDATE_VERSION = 0


def read_labelled_rows(warehouse: Warehouse, split: str) -> DataFrame:
    """Read only the text and class label columns of the split's gold table."""
    return select_training(warehouse.read(layer_table("gold", split)))


def write_features(
    warehouse: Warehouse, labelled: DataFrame, featurizer: Featurizer
) -> None:
    """Fit IDF weights on the labelled rows and write their TF-IDF vectors as ``review, label_idx, features``."""
    with scratch_table(featurizer.count_terms(labelled)) as term_counts:
        idf = fit_idf(term_counts, featurizer.num_features)
        warehouse.replace(
            FEATURES_TABLE, apply_idf(term_counts, idf).drop("term_counts")
        )


def train_and_register(
    warehouse: Warehouse,
    registry: ModelRegistry,
    featurizer: Featurizer | None = None,
    params: TrainingParams = TrainingParams(),
    run_name: str = DEFAULT_RUN_NAME,
) -> tuple[Fit, int]:
    """Fit a model on the gold train table and register it, with an input example, as the next version."""
    train = read_labelled_rows(warehouse, "train")
    fit = train_classifier(train, params, featurizer)
    return fit, _register_model(registry, fit, run_name, train)


def train_evaluate_register(
    warehouse: Warehouse,
    registry: ModelRegistry,
    featurizer: Featurizer | None = None,
    params: TrainingParams = TrainingParams(),
    run_name: str = DEFAULT_RUN_NAME,
    strict_labels: bool = False,
) -> Run:
    """Start a tracked run and call ``complete_run``. On failure, the run history keeps the parameters and the error."""
    active_run = ActiveRun(run_name, params)
    with tracking(warehouse, [active_run], registry.name):
        return complete_run(warehouse, registry, active_run, featurizer, strict_labels)


def complete_run(
    warehouse: Warehouse,
    registry: ModelRegistry,
    opened: ActiveRun,
    featurizer: Featurizer | None = None,
    strict_labels: bool = False,
) -> Run:
    """Train, evaluate and register a model, log the finished run, and report misclassifications.

    Training rows with out-of-range labels are dropped, or raise ``LabelError`` if ``strict_labels`` is set.
    Registration promotes a model to production, so nothing is registered if the run fails before its metrics
    are computed. The test split is scored in full once; the two samples scan only as many rows as they need.
    """
    spark = warehouse.spark
    if strict_labels:
        check_binary_labels(warehouse.read(layer_table("gold", "train")))
    train = read_labelled_rows(warehouse, "train")
    test = read_labelled_rows(warehouse, "test")
    fit = train_classifier(train, opened.params, featurizer)
    scored = predict_per_model(test, {_CANDIDATE_VERSION: fit.model})
    with cached(
        scored.select("model_version", "label_idx", "margin", "prediction")
    ) as predictions:
        held_out = compute_held_out_metrics(predictions).get(
            _CANDIDATE_VERSION, HeldOutMetrics()
        )
        diagnostics = {
            "test confusion matrix": metrics.confusion_matrix(predictions),
            "test predictions": metrics.sample_predictions(scored),
            "test errors": metrics.sample_errors(scored),
        }
        register_and_log = partial(
            _register_and_log_run, warehouse, registry, opened, fit, held_out, train
        )
        run, _ = run_concurrently(
            spark, [register_and_log, partial(report, spark, diagnostics)]
        )
    return run


def train_evaluate_multiclass(
    warehouse: Warehouse,
    registry: ModelRegistry,
    train: DataFrame,
    test: DataFrame,
    featurizer: Featurizer | None = None,
    params: TrainingParams = TrainingParams(),
    run_name: str = DEFAULT_RUN_NAME,
) -> Run:
    """Train, evaluate and register a multiclass model on all classes in the ``review, label_idx`` rows of ``train``.

    The test set is scored once to build the confusion matrix ``multiclass_confusion``. ``multiclass_classes`` stores
    the training, test, predicted and correct row counts per class. The run logs accuracy and F1, but not ROC AUC.
    """
    active_run = ActiveRun(run_name, params)
    with tracking(warehouse, [active_run], registry.name):
        fit = train_multiclass(train, params, featurizer)
        with scratch_table(
            metrics.confusion_matrix(fit.model.predict(test))
        ) as confusion:
            log_all_rows(
                "test confusion matrix", confusion.orderBy("label_idx", "prediction")
            )
            test_counts = metrics.class_counts(confusion)
            class_sizes = [
                {"label_idx": label_idx, "n_train": size}
                for label_idx, size in fit.class_sizes.items()
            ]
            train_counts = create_local_dataframe(
                warehouse.spark,
                class_sizes,
                StructType.fromDDL("label_idx int, n_train bigint"),
            )
            class_counts = train_counts.join(
                test_counts.withColumnRenamed("n_true", "n_test"), "label_idx", "full"
            ).fillna(0)
            warehouse.replace(CONFUSION_TABLE, confusion)
            warehouse.replace(CLASSES_TABLE, class_counts)
            held_out = HeldOutMetrics(
                *metrics.summarize_class_counts(test_counts).first()
            )
        return _register_and_log_run(
            warehouse, registry, active_run, fit, held_out, train
        )


def evaluate_probabilities(
    warehouse: Warehouse,
    registry: ModelRegistry,
    test: DataFrame,
    version: int | None = None,
) -> None:
    """Evaluate a registered multiclass model's probabilities on ``review, label_idx`` rows, scoring them once.

    Writes per-class losses and ROC AUC to ``multiclass_probabilities``, and accuracy per confidence level to
    ``multiclass_reliability``. Both are tagged with the model version, which defaults to the production version.
    """
    loaded_version = registry.load(version)
    if not isinstance(loaded_version.model, MulticlassModel):
        raise ValueError(
            f"version {loaded_version.number} of {registry.name} is not a multiclass model"
        )
    predictions = loaded_version.model.predict(test).select(
        "label_idx", "prediction", "probabilities"
    )
    with scratch_table(predictions) as scored:
        tables = {
            PROBABILITIES_TABLE: class_scores.class_report(
                scored, loaded_version.model.classes
            ),
            RELIABILITY_TABLE: class_scores.reliability(scored),
        }
        for table, df in tables.items():
            warehouse.replace(
                table,
                df.select(
                    lit(loaded_version.number).cast("bigint").alias("model_version"),
                    "*",
                ),
            )


def retrain(
    warehouse: Warehouse,
    registry: ModelRegistry,
    run_name: str,
    params: TrainingParams = TrainingParams(),
) -> dict[int, HeldOutMetrics]:
    """Train and register a replacement for the production model, and return the test metrics of both by version."""
    active_run = ActiveRun(run_name, params)
    with tracking(warehouse, [active_run], registry.name):
        current = registry.load()
        train = read_labelled_rows(warehouse, "train")
        test = read_labelled_rows(warehouse, "test")
        fit = train_classifier(train, params, current.model.featurizer)
        current_metrics, new_metrics = evaluate_models(
            test, dict(enumerate([current.model, fit.model]))
        ).values()
        run = _register_and_log_run(
            warehouse, registry, active_run, fit, new_metrics, train
        )
    return {current.number: current_metrics, run.model_version: new_metrics}


def run_parameter_sweep(
    warehouse: Warehouse,
    featurizer: Featurizer,
    grid: Sequence[TrainingParams],
    concurrent_fits: int = MAX_CONCURRENT_FITS,
) -> list[Run]:
    """Train, evaluate and log one run per parameter set, without registering any model.

    Parameter sets that differ only in regularization or iteration count share feature vectors, and all
    models are evaluated in one pass over the test split.
    """
    active_runs = [
        ActiveRun(f"sweep_{index + 1}", params) for index, params in enumerate(grid)
    ]
    with tracking(warehouse, active_runs):
        fits = train_classifiers(
            read_labelled_rows(warehouse, "train"), grid, featurizer, concurrent_fits
        )
        test_metrics = evaluate_models(
            read_labelled_rows(warehouse, "test"),
            dict(enumerate(fit.model for fit in fits)),
        )
        runs = list(map(_build_run, active_runs, fits, test_metrics.values()))
        log_runs(warehouse, runs)
    return runs


def _register_model(
    registry: ModelRegistry,
    fit: Fit | MulticlassFitResult,
    run_name: str,
    train: DataFrame,
) -> int:
    version = registry.register(fit.model, fit.params, run_name, example=train)
    log.info(
        "registered %s as version %d, trained on %d rows",
        run_name,
        version,
        fit.n_train,
    )
    return version


def _register_and_log_run(
    warehouse: Warehouse,
    registry: ModelRegistry,
    opened: ActiveRun,
    fit: Fit | MulticlassFitResult,
    held_out: HeldOutMetrics,
    train: DataFrame,
) -> Run:
    run = _build_run(
        opened, fit, held_out, _register_model(registry, fit, opened.run_name, train)
    )
    log_runs(warehouse, [run], registry.name)
    log.info("%s: %s", opened.run_name, held_out)
    return run


def _build_run(
    opened: ActiveRun,
    fit: Fit | MulticlassFitResult,
    held_out: HeldOutMetrics,
    version: int | None = None,
) -> Run:
    return Run(
        opened.run_name,
        fit.params,
        held_out,
        len(fit.model.slots),
        fit.n_train,
        version,
        opened.run_id,
    )
