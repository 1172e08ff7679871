"""Helpers for materializing intermediate tables in shared storage and joining narrow results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit

from reviewmill.runtime import session_settings
from reviewmill.sources.storage import scratch_table

Materializer = Callable[[DataFrame], DataFrame]

# Composite key of a document. The text hash distinguishes rows that incorrectly share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Shuffle files are not needed once a step is materialized, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Cap the Arrow batch size, since both the JVM and Python keep buffers sized for the largest batch.
# Texts above the cap are sent one per batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


@contextmanager
def staging(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to a scratch table in shared storage, deleted on exit.

    A job built from such steps only needs disk space for its largest shuffle, and losing an executor recomputes at
    most one step. ``options`` are passed to the Parquet writer.
    """
    with session_settings(
        spark, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF
    ), ExitStack() as stack:
        yield lambda df: stack.enter_context(scratch_table(df, options))


def select_with_document_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns followed by the given columns."""
    return documents.select("doc_id", _text_hash().alias("text_hash"), *columns)


def optional_string_column(documents: DataFrame, name: str) -> Column:
    """Return the named column, or a null string column if it does not exist."""
    return (
        col(name)
        if name in map(str.lower, documents.columns)
        else lit(None).cast("string").alias(name)
    )


def join_on_document_key(
    documents: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to the documents. ``results`` must have at most one row per ``DOCUMENT_KEY``.

    ``build_columns`` derives the new columns from a struct of the result fields, which is null for unmatched documents.
    """
    temp_cols = [
        unique_column_name(documents.columns, name)
        for name in (*DOCUMENT_KEY, "found", "own_hash")
    ]
    right_id_col, right_hash_col, result_col, left_hash_col = temp_cols
    keyed_results = results.select(
        col("doc_id").alias(right_id_col),
        col("text_hash").alias(right_hash_col),
        F.struct(*results.drop(*DOCUMENT_KEY).columns).alias(result_col),
    )
    # Hash before the join so that the text is shuffled only if it is read downstream.
    hashed = documents.withColumn(left_hash_col, _text_hash())
    join_condition = col("doc_id").eqNullSafe(col(right_id_col)) & (
        col(left_hash_col) == col(right_hash_col)
    )
    return (
        hashed.join(keyed_results, join_condition, "left")
        .withColumns(build_columns(col(result_col)))
        .drop(*temp_cols)
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by an integer key so that the result can be joined back to skewed data.

    Spark splits a skewed key across tasks only if both join sides come directly from a shuffle. Grouping by the key
    itself would prevent that, so group by its bitwise complement, which forces one more shuffle of the small aggregate.
    """
    aggregated = df.groupBy(bitwise_not(key).alias("complement")).agg(*aggregates)
    return aggregated.select(
        bitwise_not("complement").alias(key), *aggregated.columns[1:]
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    struct_col = unique_column_name(df.columns, "fields")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def unique_column_name(columns: Sequence[str], base_name: str) -> str:
    """Return a temporary column name that does not collide with any of ``columns``."""
    existing_names = {column.lower() for column in columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def _text_hash() -> Column:
    return F.hash("text")
