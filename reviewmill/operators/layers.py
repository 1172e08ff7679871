"""Bronze, silver and gold transformations for a raw ``review, label`` table.

Bronze adds lineage columns and drops nothing. Silver deduplicates the valid raw pairs and cleans their text.
Gold adds length features and enforces a fixed schema. Bronze and silver pass extra columns through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, min_by, struct

from reviewmill.functions.measures import bucket_length, flag_long, index_label
from reviewmill.functions.text import (
    char_length,
    count_words,
    has_content,
    normalize_text,
)

RAW_PAIR_COLUMNS = ("review", "label")
TIMESTAMP_COLUMNS = {
    "bronze": "_ingestion_ts",
    "silver": "_silver_ts",
    "gold": "_gold_ts",
}

# The gold schema, in order: columns available to models, then lineage columns.
GOLD_FEATURES = (
    "review",
    "label",
    "label_idx",
    "review_length",
    "word_count",
    "length_bucket",
    "is_long_review",
)
GOLD_COLUMNS = (*GOLD_FEATURES, "_split", *TIMESTAMP_COLUMNS.values())


def add_split_column(df: DataFrame, split: str) -> DataFrame:
    """Add a ``_split`` column that records the source dataset split."""
    return df.withColumn("_split", lit(split))


def add_layer_timestamp(df: DataFrame, layer: str) -> DataFrame:
    """Add the layer's processing timestamp, which is the same for all rows in a write."""
    return df.withColumn(TIMESTAMP_COLUMNS[layer], current_timestamp())


def drop_blank_text(df: DataFrame) -> DataFrame:
    return df.filter(has_content(col("review")))


def drop_unlabelled(df: DataFrame) -> DataFrame:
    return df.filter(col("label").isNotNull())


def dedup_exact(
    df: DataFrame, keys: Sequence[str] = RAW_PAIR_COLUMNS, order_by: str | None = None
) -> DataFrame:
    """Deduplicate by key and split, keeping the first whole row by ``order_by``, or an arbitrary one if it is None.

    Both variants are aggregations, so duplicates are combined map-side before the shuffle. Even a heavily
    skewed key sends only one row per input partition to its reducer.
    """
    keys = list(dict.fromkeys([*keys, *{"_split"}.intersection(df.columns)]))
    if order_by is None:
        return df.dropDuplicates(keys)
    non_key_cols = [
        name for name in df.columns if name.lower() not in {key.lower() for key in keys}
    ]
    first_row = min_by(struct(*non_key_cols), struct(order_by)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def get_distinct_valid_pairs(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Drop rows with a blank text or null label, then deduplicate on the raw ``review, label`` pair."""
    return dedup_exact(drop_unlabelled(drop_blank_text(df)), order_by=order_by)


def build_length_columns(normalized_text: Column) -> dict[str, Column]:
    """Return the silver length column expressions for text that is already normalized."""
    return {
        "review_length": char_length(normalized_text),
        "word_count": count_words(normalized_text),
    }


def clean_reviews(df: DataFrame) -> DataFrame:
    """Normalize the text and add the length columns, label index and silver timestamp. No rows are dropped."""
    cleaned_df = df.withColumn("review", normalize_text(col("review")))
    enriched_df = cleaned_df.withColumns(
        {**build_length_columns(col("review")), "label_idx": index_label(col("label"))}
    )
    return add_layer_timestamp(enriched_df, "silver")


def to_bronze(raw_df: DataFrame, split: str) -> DataFrame:
    return add_layer_timestamp(add_split_column(raw_df, split), "bronze")


def to_silver(bronze_df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Drop invalid rows and deduplicate, then clean the text.

    The order matters: texts that differ only in markup or whitespace count as distinct reviews and are all kept,
    so cleaned texts may contain duplicates, and a text consisting only of tags is kept as an empty string.
    """
    return clean_reviews(get_distinct_valid_pairs(bronze_df, order_by))


def to_gold(silver_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Add the length features and select ``GOLD_COLUMNS``, followed by ``extra_cols``."""
    length = col("review_length")
    features_df = silver_df.withColumns(
        {"length_bucket": bucket_length(length), "is_long_review": flag_long(length)}
    )
    return add_layer_timestamp(features_df, "gold").select(*GOLD_COLUMNS, *extra_cols)


def raw_to_gold(raw_df: DataFrame, split: str) -> DataFrame:
    """Transform raw data to gold in a single query plan with one shuffle."""
    return to_gold(to_silver(to_bronze(raw_df, split)))


def select_training(gold_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the text, label index and ``extra_cols`` for binary classification, excluding out-of-range labels."""
    return gold_df.filter(col("label_idx").isin(0, 1)).select(
        "review", "label_idx", *extra_cols
    )


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def summarize_per_split(
    splits: Mapping[str, DataFrame], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarize each split separately and union the results, tagged by ``_split``. Empty splits keep a totals row."""
    return union_tables(
        [
            summarize(df).select(lit(split).alias("_split"), "*")
            for split, df in splits.items()
        ]
    )
