"""Data quality audits and layer profiles, each computed from the raw splits in a single query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewmill.operators import audits, profiles
from reviewmill.operators.layers import (
    RAW_PAIR_COLUMNS,
    summarize_per_split,
    union_tables,
    to_bronze,
    to_gold,
    to_silver,
)
from reviewmill.sources.inputs import InputTables


def bronze_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, null labels and empty texts in each raw split."""
    return summarize_per_split(
        InputTables(spark, folder).raw_splits(), audits.quality_audit
    )


def label_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count negative, positive, missing and out-of-range labels in each raw split."""
    return summarize_per_split(
        InputTables(spark, folder).raw_splits(), audits.label_check
    )


def silver_drop_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows per split that are dropped as blank, unlabelled or duplicate, and those kept in silver."""
    return summarize_per_split(
        InputTables(spark, folder).raw_splits(), audits.drop_funnel
    )


def silver_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and percentage of each class in both silver splits."""
    return profiles.class_distribution(
        union_tables(list(InputTables(spark, folder).gold_splits().values()))
    )


def silver_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min, max, quartiles and mean of length and word count for the cleaned training reviews."""
    return profiles.length_summary(InputTables(spark, folder).gold("train"))


def gold_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class balance of gold train."""
    return profiles.class_balance(InputTables(spark, folder).gold("train"))


def gold_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count gold train reviews by class and length bucket."""
    return profiles.bucket_counts(InputTables(spark, folder).gold("train"))


def gold_class_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-class length statistics for the cleaned training reviews."""
    return profiles.class_length_stats(InputTables(spark, folder).gold("train"))


def split_profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare class and length distributions of gold train and test, to check that test metrics are representative."""
    return profiles.compare_splits(**InputTables(spark, folder).gold_splits())


def layer_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview five rows each from bronze train, bronze test, silver train and gold train."""
    bronze = {
        split: to_bronze(raw, split)
        for split, raw in InputTables(spark, folder).raw_splits().items()
    }
    silver = to_silver(bronze["train"])
    tables = [
        ("bronze", bronze["train"]),
        ("bronze", bronze["test"]),
        ("silver", silver),
        ("gold", to_gold(silver)),
    ]
    tagged_dfs = [
        df.select(lit(layer).alias("layer"), "_split", *RAW_PAIR_COLUMNS)
        for layer, df in tables
    ]
    return union_tables([profiles.preview(df) for df in tagged_dfs])
