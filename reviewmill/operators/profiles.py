"""Class balance and text length reports for the silver and gold layers.

Each report first aggregates to counts per class or per length, so window functions run over those
small aggregates rather than over individual reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from reviewmill.functions.measures import percent_of, share
from reviewmill.operators.layers import union_tables, add_split_column

PREVIEW_ROWS = 5
LENGTH_COLUMNS = ("review_length", "word_count")


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def class_distribution(silver: DataFrame) -> DataFrame:
    """Return the row count and unrounded percentage of each class within its split."""
    counts = _count_by(silver, "_split", "label_idx")
    pct = share(col("n_rows"), F.sum("n_rows").over(Window.partitionBy("_split"))) * 100
    return counts.withColumn("pct", pct).orderBy("_split", "label_idx")


def class_balance(gold: DataFrame) -> DataFrame:
    """Return the raw label, row count and rounded percentage of each class in a single split."""
    counts = _count_by(gold, "label_idx", "label")
    pct = percent_of(col("n_rows"), F.sum("n_rows").over(Window.partitionBy()))
    return counts.withColumn("pct", pct).orderBy("label_idx")


def bucket_counts(gold: DataFrame) -> DataFrame:
    """Count rows per class and length bucket. Empty groups are omitted."""
    return _count_by(gold, "label_idx", "length_bucket").orderBy(
        "label_idx", "length_bucket"
    )


def bucket_totals(gold: DataFrame) -> DataFrame:
    """Count rows and characters per split, class and bucket, as a compact way to reconcile two gold builds."""
    return gold.groupBy("_split", "label_idx", "length_bucket").agg(
        count("*").alias("n_rows"), F.sum("review_length").alias("total_length")
    )


def compare_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compare the row count and proportion of each class and length bucket between train and test."""
    keys = ("label_idx", "length_bucket")
    combined = union_tables(
        [
            add_split_column(train.select(*keys), "train"),
            add_split_column(test.select(*keys), "test"),
        ]
    )
    counts = combined.groupBy(*keys).agg(
        count_if(col("_split") == "train").alias("n_train"),
        count_if(col("_split") == "test").alias("n_test"),
    )
    global_window = Window.partitionBy()
    return counts.withColumns(
        {
            "train_share": share(col("n_train"), F.sum("n_train").over(global_window)),
            "test_share": share(col("n_test"), F.sum("n_test").over(global_window)),
        }
    ).orderBy(*keys)


def length_summary(silver: DataFrame) -> DataFrame:
    """Return one row per length measure with its min, quartiles, max and mean. These are null for empty input."""

    def summarize_measure(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            F.min(_when_measure(measure, col("value"))).alias("min_value"),
            *(
                _quantile(measure, percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
            F.max(_when_measure(measure, col("value"))).alias("max_value"),
            _mean(measure).alias("mean_value"),
        )

    summaries = _length_histogram(silver).agg(
        array(*map(summarize_measure, LENGTH_COLUMNS)).alias("summaries")
    )
    return summaries.select(inline("summaries"))


def class_length_stats(gold: DataFrame) -> DataFrame:
    """Return each class's row count, mean, sample stddev and median of length, and mean and median word count."""
    class_size = F.max("n_total")
    sum_of_squares = F.sum(
        _when_measure(
            "review_length", col("n_rows") * (col("value") - col("mean")) ** 2
        )
    )
    return (
        _length_histogram(gold, by=["label_idx"])
        .groupBy("label_idx")
        .agg(
            class_size.alias("n"),
            _mean("review_length").alias("avg_length"),
            sqrt(share(sum_of_squares, class_size - 1)).alias("std_length"),
            _quantile("review_length", 0.5).alias("median_length"),
            _mean("word_count").alias("avg_words"),
            _quantile("word_count", 0.5).alias("median_words"),
        )
        .orderBy("label_idx")
    )


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))


def _length_histogram(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per measure and value, adding the cumulative count, total count and mean.

    Lengths have low cardinality regardless of the number of reviews. A histogram gives exact
    quantiles and is cheaper than merging a quantile sketch from every task.
    """
    unpivoted = df.unpivot(list(by), list(LENGTH_COLUMNS), "measure", "value")
    cumulative_window = Window.partitionBy(*by, "measure").orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _count_by(unpivoted, *by, "measure", "value").withColumns(
        {
            "n_up_to": F.sum("n_rows").over(cumulative_window),
            "n_total": F.sum("n_rows").over(full_window),
            "mean": F.sum(col("n_rows") * col("value")).over(full_window)
            / F.sum("n_rows").over(full_window),
        }
    )


def _when_measure(measure: str, value: Column) -> Column:
    return when(col("measure") == measure, value)


def _mean(measure: str) -> Column:
    return F.max(_when_measure(measure, col("mean")))


def _quantile(measure: str, fraction: float) -> Column:
    """Return the smallest value whose cumulative share of rows is at least ``fraction``, without interpolation."""
    return F.min(
        _when_measure(
            measure, when(col("n_up_to") >= col("n_total") * fraction, col("value"))
        )
    )
