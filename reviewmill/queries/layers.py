"""Queries for the bronze, silver and gold tables and their cleaning rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, unix_seconds

from reviewmill.config import LAYERS
from reviewmill.functions.text import char_length, normalize_text
from reviewmill.operators.audits import count_copies
from reviewmill.operators.layers import (
    GOLD_FEATURES,
    RAW_PAIR_COLUMNS,
    summarize_per_split,
    union_tables,
    add_split_column,
    build_length_columns,
    to_bronze,
    to_silver,
)
from reviewmill.operators.profiles import bucket_totals
from reviewmill.operators.serving import select_distinct_texts
from reviewmill.plans.gates import refresh_bronze_gated
from reviewmill.plans.layers import (
    describe_layers,
    read_layer,
    refresh_layers,
    report_layers,
)
from reviewmill.plans.merges import merge_into_gold
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.warehouse import Warehouse


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both raw splits into bronze, run the bronze reports, and return all ingested rows."""
    return _refresh_and_read_layer(
        spark, folder, "bronze", [*RAW_PAIR_COLUMNS, "_split"]
    )


def bronze_write_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both raw splits into bronze and return the row, null-label and empty-text counts observed on write."""
    warehouse = Warehouse.fresh(spark, "layers")
    return refresh_layers(
        warehouse, InputTables(spark, folder).link_raw_splits(warehouse), ["bronze"]
    )


def bronze_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze quality gate on the raw splits, then with the new reviews as train, and return both audits."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.fresh(spark, "gate")
    sources = inputs.link_raw_splits(warehouse)
    warehouse.replace(
        "raw_arrivals", inputs.table("new_reviews").select(*RAW_PAIR_COLUMNS)
    )
    sources_by_run = {
        "raw_splits": sources,
        "new_reviews": sources | {"train": warehouse.qualified("raw_arrivals")},
    }
    runs = {
        name: refresh_bronze_gated(warehouse, run_sources)
        for name, run_sources in sources_by_run.items()
    }
    audits = union_tables(
        [run.audits.select(lit(name).alias("offer"), "*") for name, run in runs.items()]
    )
    return audits.withColumn("broken_limits", array_join("broken_limits", ",")).drop(
        "run_id", "audited_at", "folder"
    )


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze and silver, run the silver reports, and return the deduplicated, cleaned rows with lengths."""
    return _refresh_and_read_layer(
        spark,
        folder,
        "silver",
        ["_split", *RAW_PAIR_COLUMNS, "review_length", "word_count", "label_idx"],
    )


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all three layers, profile gold train, and return the gold rows of both splits."""
    return _refresh_and_read_layer(spark, folder, "gold", [*GOLD_FEATURES, "_split"])


def layers_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all six layer tables and return row and column counts for them and the raw tables."""
    warehouse = Warehouse.fresh(spark, "layers")
    sources = InputTables(spark, folder).link_raw_splits(warehouse)
    refresh_layers(warehouse, sources)
    return describe_layers(warehouse, sources)


def layers_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a refresh between the two silver tables, resume it, and summarize the resulting gold tables."""
    warehouse = Warehouse.fresh(spark, "layers")
    sources = InputTables(spark, folder).link_raw_splits(warehouse)
    refresh_layers(warehouse, sources, run_id="interrupted", stop_after="silver_train")
    refresh_layers(warehouse, sources, run_id="interrupted")
    return bucket_totals(union_tables(list(read_layer(warehouse, "gold").values())))


def gold_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the train layers, merge the new reviews in two batches split by time, and return gold train.

    The first batch is merged again to simulate a scheduler retry. The merge is idempotent, so this is a no-op.
    """
    inputs = InputTables(spark, folder)
    new_reviews = inputs.table("new_reviews")
    epoch_seconds = unix_seconds("submitted_at")
    midpoint = new_reviews.agg(
        coalesce((F.min(epoch_seconds) + F.max(epoch_seconds)) / 2, lit(0.0))
    ).first()[0]
    first_batch = new_reviews.filter(epoch_seconds < midpoint)
    second_batch = new_reviews.filter(epoch_seconds >= midpoint)

    warehouse = Warehouse.fresh(spark, "merge")
    refresh_layers(warehouse, {"train": inputs.link_raw_splits(warehouse)["train"]})
    for batch in (first_batch, second_batch, first_batch):
        merge_into_gold(warehouse, batch, "train")
    return warehouse.read("gold_train").select(*GOLD_FEATURES)


def table_overwrite_with_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the new reviews to a table, overwrite its data and schema with the train split, and read it back."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.fresh(spark, "overwrite")
    warehouse.replace("reviews", inputs.table("new_reviews"))
    warehouse.replace("reviews", add_split_column(inputs.raw("train"), "train"))
    return spark.table(warehouse.qualified("reviews"))


def silver_keeps_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver rows for the new reviews, each retaining the extra columns of one of its source rows."""
    new_reviews = spark.read.parquet(InputTables(spark, folder).path("new_reviews"))
    silver = to_silver(to_bronze(new_reviews, "arrivals"))
    return silver.select(*(name for name in silver.columns if not name.startswith("_")))


def dedup_exact_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated raw (review, label) pairs of each split with their occurrence counts."""
    return summarize_per_split(InputTables(spark, folder).raw_splits(), count_copies)


def normalize_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Apply silver text normalization to each new review and return it with its raw and cleaned lengths."""
    reviews = select_distinct_texts(InputTables(spark, folder).table("new_reviews"))
    raw_text = col("review")
    cleaned = reviews.withColumns(
        {"clean_review": normalize_text(raw_text), "raw_length": char_length(raw_text)}
    )
    return cleaned.drop("review").withColumns(build_length_columns(col("clean_review")))


def _refresh_and_read_layer(
    spark: SparkSession, folder: str, layer: str, columns: Sequence[str]
) -> DataFrame:
    warehouse = Warehouse.fresh(spark, "layers")
    sources = InputTables(spark, folder).link_raw_splits(warehouse)
    report_layers(
        warehouse,
        [layer],
        refresh_layers(warehouse, sources, LAYERS[: LAYERS.index(layer) + 1]),
    )
    return union_tables(
        [df.select(*columns) for df in read_layer(warehouse, layer).values()]
    )
