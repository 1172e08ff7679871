"""Track training runs: their parameters, logged before fitting, and their final status.

The history is append-only. A row is added to ``run_events`` when a run starts or fails, and to ``runs``, with its
metrics, when it finishes. ``read_run_history`` aggregates both tables into one row per run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    lit,
    make_dt_interval,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from reviewmill.config import DEFAULT_MODEL_NAME, TrainingParams
from reviewmill.operators.classifier import (
    MODELS_PER_PASS,
    SentimentModel,
    predict_per_model,
)
from reviewmill.operators.metrics import evaluate
from reviewmill.runtime import create_local_dataframe, log
from reviewmill.sources.registry import ModelRegistry
from reviewmill.sources.warehouse import Warehouse

RUNS_TABLE = "runs"
EVENTS_TABLE = "run_events"
PARAM_COLUMNS = ("num_features", "max_iter", "reg_param", "elastic_net", "min_doc_freq")
METRIC_COLUMNS = ("test_accuracy", "test_f1", "test_auc_roc")

# In ascending precedence. A run's status is that of its highest-precedence event, so clock skew cannot affect it.
STATUSES = RUNNING, KILLED, FAILED, FINISHED = (
    "running",
    "killed",
    "failed",
    "finished",
)

# Spark error messages can contain megabytes of stack traces and query plans.
MAX_ERROR_LENGTH = 4000

PARAMS_SCHEMA = "num_features int, max_iter int, reg_param double, elastic_net double, min_doc_freq int"
_SCHEMAS = {
    RUNS_TABLE: f"""
        experiment string, run_name string, model_version bigint, {PARAMS_SCHEMA},
        n_train bigint, n_weighted_slots bigint, n_test bigint,
        test_accuracy double, test_f1 double, test_auc_roc double, run_id string
    """,
    EVENTS_TABLE: f"run_id string, experiment string, run_name string, status string, {PARAMS_SCHEMA}, error string",
}


def _new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class HeldOutMetrics:
    """A model's test set metrics. A metric is None if it is undefined for the test set."""

    n_test: int = 0
    test_accuracy: float | None = None
    test_f1: float | None = None
    test_auc_roc: float | None = None


@dataclass(frozen=True)
class ActiveRun:
    """Run metadata that is available before training starts."""

    run_name: str
    params: TrainingParams
    run_id: str = field(default_factory=_new_run_id)


@dataclass(frozen=True)
class Run:
    """A finished run. ``model_version`` is None if the model was not registered."""

    run_name: str
    params: TrainingParams
    metrics: HeldOutMetrics
    n_weighted_slots: int
    n_train: int | None = None
    model_version: int | None = None
    run_id: str = field(default_factory=_new_run_id)


def compute_held_out_metrics(scored: DataFrame) -> dict[int, HeldOutMetrics]:
    """Compute metrics for each ``model_version`` in the scored test rows."""
    return {
        row.model_version: HeldOutMetrics(
            row.n_rows, row.accuracy, row.weighted_f1, row.auc_roc
        )
        for row in evaluate(scored, by=["model_version"]).collect()
    }


def evaluate_models(
    test: DataFrame, models: Mapping[int, SentimentModel]
) -> dict[int, HeldOutMetrics]:
    """Evaluate several models, reading and hashing the test rows once per batch of models."""
    metrics = dict.fromkeys(models, HeldOutMetrics())
    for batch in batched(models.items(), MODELS_PER_PASS):
        metrics |= compute_held_out_metrics(predict_per_model(test, dict(batch)))
    return metrics


@contextmanager
def tracking(
    warehouse: Warehouse,
    runs: Sequence[ActiveRun],
    experiment: str = DEFAULT_MODEL_NAME,
) -> Iterator[None]:
    """Mark runs as running on entry. The caller finishes each one by logging a ``Run`` with the same id.

    If the block raises, unfinished runs are marked failed (or killed, on an interrupt) with the error message,
    and the exception is re-raised.
    """

    def log_status(status: str, error: str | None = None) -> None:
        events = [
            {**vars(run), **asdict(run.params), "status": status, "error": error}
            for run in runs
        ]
        warehouse.append(
            EVENTS_TABLE,
            _create_entries_df(warehouse, EVENTS_TABLE, events, experiment),
        )

    log_status(RUNNING)
    try:
        yield
    except BaseException as error:
        try:
            message = f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]
            log_status(FAILED if isinstance(error, Exception) else KILLED, message)
        except Exception:
            log.exception(
                "the failure could not be recorded, so the history still shows the run as running"
            )
        raise


def log_runs(
    warehouse: Warehouse, runs: Sequence[Run], experiment: str = DEFAULT_MODEL_NAME
) -> None:
    """Append finished runs to the run history. ``experiment`` is the model name."""
    _backfill_run_ids(warehouse)
    entries = [
        {**vars(run), **asdict(run.params), **asdict(run.metrics)} for run in runs
    ]
    warehouse.append(
        RUNS_TABLE, _create_entries_df(warehouse, RUNS_TABLE, entries, experiment)
    )


def mark_stale_runs_killed(warehouse: Warehouse, age: timedelta) -> None:
    """Mark runs that have been running for at least ``age`` as killed, since a crashed process logs no final event.

    If such a run finishes later, the finished status takes precedence.
    """
    is_stale = col("started_at") <= current_timestamp() - make_dt_interval(
        secs=lit(int(age.total_seconds()))
    )
    stale_runs = read_run_history(warehouse).filter(
        (col("status") == RUNNING) & is_stale
    )
    updates = {
        "status": lit(KILLED),
        "error": lit(f"no end within {age}"),
        "logged_at": current_timestamp(),
    }
    columns = _read_or_empty(warehouse, EVENTS_TABLE).columns
    warehouse.append(
        EVENTS_TABLE, stale_runs.withColumns(updates).select(*columns).coalesce(1)
    )


def log_registered_versions(
    warehouse: Warehouse, registry: ModelRegistry, test: DataFrame
) -> None:
    """Evaluate every registered version on the same test set and log each as a separate run."""
    for batch in registry.load_all():
        metrics = evaluate_models(
            test, {version.number: version.model for version in batch}
        )
        for version in batch:
            run = Run(
                version.run_name,
                version.params,
                metrics[version.number],
                n_weighted_slots=len(version.model.slots),
                model_version=version.number,
            )
            log_runs(warehouse, [run], registry.name)


def read_run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per run: ``started_at`` plus the ``status``, parameters and other fields of its final event.

    Only finished runs have metrics and a model version, and only failed or killed runs have an ``error``.
    """
    finished = _with_run_ids(_read_or_empty(warehouse, RUNS_TABLE)).withColumn(
        "status", lit(FINISHED)
    )
    events = _read_or_empty(warehouse, EVENTS_TABLE).unionByName(
        finished, allowMissingColumns=True
    )
    status_rank = array_position(lit(list(STATUSES)), col("status"))
    aggregated = events.groupBy("run_id").agg(
        max_by(struct("*"), status_rank).alias("last"),
        F.min("logged_at").alias("started_at"),
    )
    return aggregated.select("last.*", "started_at")


def _create_entries_df(
    warehouse: Warehouse,
    table: str,
    entries: Sequence[Mapping],
    experiment: str | None = None,
) -> DataFrame:
    entries = [{**entry, "experiment": experiment} for entry in entries]
    df = create_local_dataframe(
        warehouse.spark, entries, StructType.fromDDL(_SCHEMAS[table])
    )
    return df.coalesce(1).withColumn("logged_at", current_timestamp())


def _read_or_empty(warehouse: Warehouse, table: str) -> DataFrame:
    return (
        warehouse.read(table)
        if warehouse.exists(table)
        else _create_entries_df(warehouse, table, [])
    )


def _with_run_ids(runs: DataFrame) -> DataFrame:
    """Derive ``run_id`` from a row hash for legacy tables that lack the column."""
    return (
        runs
        if "run_id" in runs.columns
        else runs.withColumn("run_id", F.hex(xxhash64(*runs.columns)))
    )


def _backfill_run_ids(warehouse: Warehouse) -> None:
    existing_runs = _read_or_empty(warehouse, RUNS_TABLE)
    if "run_id" not in existing_runs.columns:
        warehouse.replace(RUNS_TABLE, _with_run_ids(existing_runs))
