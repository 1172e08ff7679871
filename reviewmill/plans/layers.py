"""Build and maintain the bronze, silver and gold tables, which are named ``<layer>_<split>``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reviewmill.config import LAYERS, SPLITS, layer_table
from reviewmill.operators import audits, profiles
from reviewmill.operators.layers import (
    summarize_per_split,
    raw_to_gold,
    union_tables,
    to_bronze,
    to_gold,
    to_silver,
)
from reviewmill.plans.merges import read_merged_pairs
from reviewmill.runtime import create_local_dataframe, log, report, run_concurrently
from reviewmill.sources.warehouse import Warehouse

_AUDIT_SCHEMA = "_split string, n_rows bigint, null_labels bigint, empty_reviews bigint"


def read_layer(
    warehouse: Warehouse, layer: str, splits: Sequence[str] = SPLITS
) -> dict[str, DataFrame]:
    """Read the tables of one layer, keyed by split."""
    return {split: warehouse.read(layer_table(layer, split)) for split in splits}


def refresh_layers(
    warehouse: Warehouse,
    sources: Mapping[str, str],
    layers: Sequence[str] = LAYERS,
    *,
    run_id: str | None = None,
    stop_after: str | None = None,
    take_over: bool = False,
) -> DataFrame:
    """Rebuild the given layers for every split, each from its stored upstream layer.

    ``sources`` maps a split to the qualified name of its raw table. Splits are independent, so they are
    refreshed concurrently. An interrupted run is safe to rerun, and a retry with the same ``run_id``
    skips the tables already completed. ``stop_after`` names the last table to build, with tables
    ordered by layer and then by split.

    Bronze also includes the pairs merged into the split, so a refresh preserves them. Layer tables
    that another job created as managed tables are rejected unless ``take_over`` is set, in which case
    the table names are repointed to the new data and the old files are left in place.

    Returns the quality audit of each bronze table in the run, collected during the write.
    """
    if not set(layers) <= set(LAYERS):
        raise ValueError(f"layers must be among {LAYERS}")
    tables = [
        layer_table(layer, split)
        for layer in LAYERS
        if layer in layers
        for split in sources
    ]
    if stop_after is not None:
        tables = tables[: tables.index(stop_after) + 1]

    metrics_by_split = {}

    def refresh_split(split: str) -> None:
        resuming = run_id is not None
        for layer in LAYERS:
            table = layer_table(layer, split)
            if table not in tables:
                continue
            resuming = resuming and warehouse.written_by(table) == run_id
            if resuming:
                warehouse.reopen(table, take_over)
                if layer == "bronze":
                    metrics_by_split[split] = (
                        audits.quality_audit(warehouse.read(table)).first().asDict()
                    )
            elif layer == "bronze":
                df, observation = audits.observe_quality(
                    _build_layer(warehouse, layer, split, sources[split])
                )
                warehouse.replace(table, df, run_id, take_over)
                metrics_by_split[split] = observation.get
            else:
                warehouse.replace(
                    table,
                    _build_layer(warehouse, layer, split, sources[split]),
                    run_id,
                    take_over,
                )
            log.info(
                "%s %s", "kept" if resuming else "stored", warehouse.qualified(table)
            )

    run_concurrently(
        warehouse.spark, [partial(refresh_split, split) for split in sources]
    )
    audit_rows = [
        {"_split": split, **metrics_by_split[split]}
        for split in sources
        if split in metrics_by_split
    ]
    return create_local_dataframe(
        warehouse.spark, audit_rows, StructType.fromDDL(_AUDIT_SCHEMA)
    )


def build_bronze_rows(warehouse: Warehouse, split: str, source_table: str) -> DataFrame:
    """Build a split's bronze DataFrame from the union of ``source_table`` and any pairs merged into the split."""
    warehouse.spark.catalog.refreshTable(source_table)
    raw = warehouse.spark.table(source_table)
    merged = read_merged_pairs(warehouse, split)
    return to_bronze(
        raw if merged is None else raw.unionByName(merged, allowMissingColumns=True),
        split,
    )


def write_gold_from_raw(
    warehouse: Warehouse, raw_splits: Mapping[str, DataFrame]
) -> None:
    """Overwrite the gold tables directly from raw data, for jobs that do not need bronze and silver."""
    tables = {
        layer_table("gold", split): raw_to_gold(raw, split)
        for split, raw in raw_splits.items()
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, table, df) for table, df in tables.items()],
    )


def describe_layers(warehouse: Warehouse, sources: Mapping[str, str]) -> DataFrame:
    """Summarize the rows, columns and write times of the raw tables and every layer table."""
    layers = {
        "raw": {split: warehouse.spark.table(name) for split, name in sources.items()}
    }
    layers |= {layer: read_layer(warehouse, layer, list(sources)) for layer in LAYERS}
    return union_tables(
        [
            summarize_per_split(
                tables, partial(audits.table_shape, layer=layer)
            ).select(lit(layer).alias("layer"), "*")
            for layer, tables in layers.items()
        ]
    )


def report_layers(
    warehouse: Warehouse, layers: Sequence[str] = LAYERS, audit: DataFrame | None = None
) -> dict[str, list[Row]]:
    """Log and return the post-refresh summary reports for the given layers.

    Pass the ``audit`` returned by ``refresh_layers`` to avoid rescanning bronze.
    """
    reports = {}
    for layer in layers:
        reports |= _REPORT_BUILDERS[layer](read_layer(warehouse, layer))
    if audit is not None and "bronze" in layers:
        reports["bronze audit"] = audit
    return report(warehouse.spark, reports)


def _build_layer(
    warehouse: Warehouse, layer: str, split: str, source_table: str
) -> DataFrame:
    if layer == "bronze":
        return build_bronze_rows(warehouse, split, source_table)
    if layer == "silver":
        return to_silver(warehouse.read(layer_table("bronze", split)))
    return to_gold(warehouse.read(layer_table("silver", split)))


def _build_bronze_reports(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "bronze audit": summarize_per_split(bronze, audits.quality_audit),
        **{
            f"bronze {split} sample": profiles.preview(df)
            for split, df in bronze.items()
        },
    }


def _build_silver_reports(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    labels = union_tables([df.select("_split", "label_idx") for df in silver.values()])
    return {
        "silver rows": summarize_per_split(silver, audits.row_count),
        "silver classes": profiles.class_distribution(labels),
        "silver train lengths": profiles.length_summary(silver["train"]),
        "silver train sample": profiles.preview(silver["train"]),
    }


def _build_gold_reports(gold: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    train = gold["train"]
    return {
        "gold train balance": profiles.class_balance(train),
        "gold train buckets": profiles.bucket_counts(train),
        "gold train lengths": profiles.class_length_stats(train),
        "gold train sample": profiles.preview(train),
    }


_REPORT_BUILDERS = {
    "bronze": _build_bronze_reports,
    "silver": _build_silver_reports,
    "gold": _build_gold_reports,
}
