"""Assign global row numbers in a given sort order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import StructType

from reviewmill.llm.staging import staging, unique_column_name
from reviewmill.runtime import create_local_dataframe
from reviewmill.sources.storage import materialize_for_application

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 0-based row number, ordered by ``order_by``, as ``output_col``. Tied rows get consecutive numbers.

    Rows are range-partitioned evenly, even when sort keys tie, and each partition is sorted and numbered
    independently. The rows are materialized once, so the result is stable and cheap to read again.
    """
    spark = df.sparkSession
    sort_keys = [*order_by, col(output_col)]
    with staging(spark) as materialize:
        with_tiebreaker_df = materialize(
            df.withColumn(output_col, monotonically_increasing_id())
        )
        sorted_df = with_tiebreaker_df.repartitionByRange(
            *sort_keys
        ).sortWithinPartitions(*sort_keys)
        partitioned_df = materialize_for_application(
            sorted_df.withColumn(output_col, monotonically_increasing_id())
        )

    partition_col, offset_col = (
        unique_column_name(partitioned_df.columns, base_name)
        for base_name in ("range", "before")
    )
    partitioned_df = partitioned_df.withColumn(
        partition_col, shiftright(output_col, _ROW_BITS)
    )
    # Collects only one row per shuffle partition, regardless of table size.
    partition_sizes = sorted(
        partitioned_df.groupBy(partition_col).agg(count("*")).collect()
    )
    cumulative_sizes = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        {partition_col: partition_id, offset_col: offset}
        for (partition_id, _), offset in zip(partition_sizes, cumulative_sizes)
    ]
    offsets = create_local_dataframe(
        spark,
        offsets,
        StructType.fromDDL(f"{partition_col} bigint, {offset_col} bigint"),
    )
    row_number = col(offset_col) + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return (
        partitioned_df.join(broadcast(offsets), partition_col)
        .withColumn(output_col, row_number)
        .drop(partition_col, offset_col)
    )
