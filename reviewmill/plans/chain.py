"""End-to-end pipeline from uploaded CSV files to a registered model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from reviewmill.config import (
    DEFAULT_MODEL_NAME,
    DEFAULT_RUN_NAME,
    LAYERS,
    SPLITS,
    TrainingParams,
)
from reviewmill.operators.features import Featurizer
from reviewmill.plans.layers import refresh_layers, report_layers
from reviewmill.plans.runs import Run
from reviewmill.plans.training import train_evaluate_register
from reviewmill.plans.uploads import (
    DIALECT_REJECTS_TABLE,
    load_dialect_files,
    load_uploads,
    raw_table_name,
)
from reviewmill.runtime import report
from reviewmill.sources.csv_dialects import REVIEW_SCHEMA, CsvDialect
from reviewmill.sources.registry import ModelRegistry
from reviewmill.sources.warehouse import Warehouse

STAGES = ("load", *LAYERS, "train")


def get_model_registry(
    warehouse: Warehouse, model_name: str = DEFAULT_MODEL_NAME
) -> ModelRegistry:
    """Return the registry for ``model_name``, stored in the warehouse's ``models`` directory."""
    return ModelRegistry.named(warehouse.spark, warehouse.folder("models"), model_name)


def get_raw_sources(warehouse: Warehouse) -> dict[str, str]:
    """Return the qualified names of the warehouse's raw tables, keyed by split."""
    missing = [
        raw_table_name(split)
        for split in SPLITS
        if not warehouse.exists(raw_table_name(split))
    ]
    if missing:
        raise LookupError(f"load {' and '.join(missing)} first")
    return {split: warehouse.qualified(raw_table_name(split)) for split in SPLITS}


def csv_to_silver(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    dialect: CsvDialect,
    schema: str = REVIEW_SCHEMA,
) -> DataFrame:
    """Load each split's CSV files through raw and bronze to silver, preserving all columns.

    ``schema`` must include the text and label columns. Logs the rejected record counts and the bronze audit, and
    returns the audit.
    """
    load_dialect_files(warehouse, paths, dialect, schema)
    sources = {split: warehouse.qualified(raw_table_name(split)) for split in paths}
    audit = refresh_layers(warehouse, sources, ("bronze", "silver"))
    group_keys = ("split_name", "reason", "bad_column")
    reject_counts = (
        warehouse.read(DIALECT_REJECTS_TABLE)
        .groupBy(*group_keys)
        .count()
        .orderBy(*group_keys)
    )
    report(warehouse.spark, {"records set aside": reject_counts, "bronze audit": audit})
    return audit


def run_pipeline(
    warehouse: Warehouse,
    uploads: DataFrame | None = None,
    stages: Sequence[str] = STAGES,
    *,
    featurizer: Featurizer | None = None,
    params: TrainingParams = TrainingParams(),
    model_name: str = DEFAULT_MODEL_NAME,
    run_name: str = DEFAULT_RUN_NAME,
    run_id: str | None = None,
    strict_labels: bool = False,
) -> Run | None:
    """Run the selected stages (all by default) in pipeline order and return the training run, if any.

    Stages exchange data only through stored tables, so each can also run independently in its own session.
    """
    if not set(stages) <= set(STAGES):
        raise ValueError(f"stages must be among {STAGES}")
    if "load" in stages:
        if uploads is None:
            raise ValueError("the load stage needs uploads")
        load_uploads(warehouse, uploads)
    layers = [layer for layer in LAYERS if layer in stages]
    if layers:
        report_layers(
            warehouse,
            layers,
            refresh_layers(
                warehouse, get_raw_sources(warehouse), layers, run_id=run_id
            ),
        )
    if "train" in stages:
        registry = get_model_registry(warehouse, model_name)
        return train_evaluate_register(
            warehouse, registry, featurizer, params, run_name, strict_labels
        )
    return None
