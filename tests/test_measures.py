"""Tests for label indexing, length buckets, percentages, sigmoid and time buckets."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, timestamp_micros, unix_seconds

from reviewmill.functions import measures
from tests.support.frames import apply_column_function


def test_labels_are_shifted_and_not_validated(spark):
    labels = [1, 2, 0, 5, None, 2**31, 2**31 + 1, -(2**63)]
    assert apply_column_function(spark, measures.index_label, labels, "bigint") == [
        0,
        1,
        -1,
        4,
        None,
        2**31 - 1,
        None,
        None,
    ]


def test_length_buckets_include_lower_bound(spark):
    lengths = [0, 99, 100, 499, 500, 999, 1000, None]
    buckets = [
        "short",
        "short",
        "medium",
        "medium",
        "long",
        "long",
        "very_long",
        "very_long",
    ]
    assert (
        apply_column_function(spark, measures.bucket_length, lengths, "int") == buckets
    )
    assert apply_column_function(spark, measures.flag_long, lengths, "int") == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        None,
    ]


def test_bucket_length_requires_one_name_per_bucket(spark):
    with pytest.raises(ValueError, match="one more name"):
        measures.bucket_length(lit(1), bounds=(10, 20), names=("low", "high"))


def test_percentage_is_rounded_after_double_precision_division(spark):
    percentages = apply_column_function(
        spark, lambda total: measures.percent_of(lit(23), total), [160, 23, 0], "bigint"
    )
    assert percentages == [Decimal("14.37"), Decimal("100.00"), None]


def test_sigmoid_handles_extreme_margins(spark):
    assert apply_column_function(
        spark, measures.sigmoid, [0.0, 1e6, -1e6, None], "double"
    ) == [0.5, 1.0, 0.0, None]


def test_time_buckets_use_utc_including_pre_epoch_timestamps(spark):
    micros = [0, 86_400_000_000 - 1, -1]

    def wrap_for_micros(bucket_fn):
        return lambda value: bucket_fn(timestamp_micros(value))

    days = apply_column_function(
        spark, wrap_for_micros(measures.utc_date), micros, "bigint"
    )
    assert [str(day) for day in days] == ["1970-01-01", "1970-01-01", "1969-12-31"]
    hours = apply_column_function(
        spark,
        wrap_for_micros(lambda ts: unix_seconds(measures.utc_hour(ts))),
        micros,
        "bigint",
    )
    assert hours == [0, 23 * 3600, -3600]
