"""Helpers for creating small DataFrames and inspecting results and query plans."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewmill.runtime import create_local_dataframe

RAW_SCHEMA = "review string, label bigint"


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str = RAW_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return create_local_dataframe(
        spark,
        [
            row if isinstance(row, dict) else dict(zip(struct.names, row))
            for row in rows
        ],
        struct,
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value, preserving order. The shuffle forces evaluation through codegen."""
    df = create_df(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(2)
    return [
        row[1]
        for row in sorted(df.select("position", function(col("value"))).collect())
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the row count of each shuffle stage."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage .*?rowCount=([\d.E+]+)", plan)
    ]
