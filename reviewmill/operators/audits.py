"""Data quality metrics. These audits report issues but never fail on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from reviewmill.config import NEGATIVE_LABEL, POSITIVE_LABEL
from reviewmill.functions.measures import total
from reviewmill.functions.text import has_content, is_empty, normalize_text
from reviewmill.operators.layers import (
    RAW_PAIR_COLUMNS,
    TIMESTAMP_COLUMNS,
    drop_blank_text,
    drop_unlabelled,
)
from reviewmill.runtime import copy_to_new_session
from reviewmill.sources.csv_files import OK, is_accepted, is_rejected


def row_count(rows: DataFrame) -> DataFrame:
    return rows.agg(count("*").alias("n_rows"))


def quality_audit(rows: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count rows, null labels and empty texts in a single scan. Also supports streaming DataFrames."""
    return rows.groupBy(*by).agg(*_quality_counts())


def observe_quality(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the rows unchanged, with an Observation that collects ``quality_audit`` counts during the first action."""
    observation = Observation()
    # In Spark 4.1, a session that has used an Observation can no longer apply a newly fitted MLlib regression model.
    return (
        copy_to_new_session(rows).observe(observation, *_quality_counts()),
        observation,
    )


def label_check(raw: DataFrame) -> DataFrame:
    """Report the row count and label range per label status, to identify rows unusable for binary training."""
    label = col("label")
    status = (
        when(label.isNull(), "missing")
        .when(label == NEGATIVE_LABEL, "negative")
        .when(label == POSITIVE_LABEL, "positive")
        .otherwise("off_scale")
    )
    return raw.groupBy(status.alias("status")).agg(
        count("*").alias("n_rows"),
        F.min(label).alias("min_label"),
        F.max(label).alias("max_label"),
    )


def count_copies(raw: DataFrame) -> DataFrame:
    """Return each distinct raw pair that reaches silver, with its row count before deduplication."""
    return (
        drop_unlabelled(drop_blank_text(raw))
        .groupBy(*RAW_PAIR_COLUMNS)
        .agg(count("*").alias("n_copies"))
    )


def drop_funnel(raw: DataFrame) -> DataFrame:
    """Count raw rows by the first silver rule that drops them, along with those that reach silver, in a single scan."""
    is_blank = ~has_content(col("review"))
    # Shuffle the text only for usable rows; the others collapse into a few groups.
    usable_text = when(~is_blank & col("label").isNotNull(), col("review"))
    group_counts = raw.groupBy(
        is_blank.alias("is_blank"), usable_text.alias("text"), "label"
    ).count()

    n_rows, text = col("count"), col("text")
    return group_counts.agg(
        total(n_rows).alias("n_raw"),
        total(when(col("is_blank"), n_rows)).alias("n_blank_text"),
        total(when(~col("is_blank") & text.isNull(), n_rows)).alias("n_null_label"),
        total(when(text.isNotNull(), n_rows - 1)).alias("n_repeats"),
        count(text).alias("n_silver"),
        count(when(normalize_text(text) == "", 1)).alias("n_empty_after_cleaning"),
    )


def table_shape(table: DataFrame, layer: str) -> DataFrame:
    """Count a layer table's rows, columns and distinct write timestamps. Multiple timestamps indicate mixed runs."""
    write_time = (
        col(TIMESTAMP_COLUMNS[layer])
        if layer in TIMESTAMP_COLUMNS
        else lit(None).cast("timestamp")
    )
    rows_per_write = table.groupBy(write_time.alias("write_time")).count()
    return rows_per_write.agg(
        total(col("count")).alias("n_rows"),
        lit(len(table.columns)).alias("n_columns"),
        count("write_time").alias("n_write_times"),
    )


def upload_audit(validated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report each file's status and record counts from the output of ``validate_uploads``."""
    return validated.groupBy(*by, "status").agg(
        count_if(is_accepted()).alias("n_accepted"),
        count_if(is_rejected() & (col("status") == OK)).alias("n_rejected"),
    )


def raw_table_audit(records: DataFrame) -> DataFrame:
    """Count files, records and nulls per split for accepted upload records."""
    return records.groupBy("split_name").agg(
        count_distinct("upload_id").alias("n_files"),
        count("*").alias("n_rows"),
        count_if(col("label").isNull()).alias("null_labels"),
        count_if(col("review").isNull()).alias("null_reviews"),
    )


def _quality_counts() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count_if(col("label").isNull()).alias("null_labels"),
        count_if(is_empty(col("review"))).alias("empty_reviews"),
    ]
