"""Align records from CSV files with different headers, to handle schema drift (reordered, added or dropped columns).

Each file is parsed using its own header. The layouts remain a DataFrame that is joined to the records, so this scales
to any number of files; only the column names are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    col,
    count,
    first,
    forall,
    from_csv,
    get,
    length,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from reviewmill.sources.csv_files import BAD_FIELD_COUNT, BAD_HEADER
from reviewmill.sources.csv_records import RecordPatterns

MAX_COLUMNS = 1024
MAX_NAME_LENGTH = 1024


def align_by_header(
    records: DataFrame,
    required: Sequence[str],
    patterns: RecordPatterns,
    options: Mapping[str, str],
) -> tuple[list[str], DataFrame]:
    """Return the merged column names and the records aligned to them, given materialized ``assemble_records`` output.

    The result has ``file``, one ``field_<position>`` per name, and a ``fault`` and the raw ``record`` for malformed
    records. Names are matched case-insensitively, and columns missing from a file are null. A header must have unique,
    non-empty names and include all ``required`` columns. Otherwise every record in its file has a fault, including
    the first.
    """
    line = col("line")
    records = records.withColumn("width", patterns.count_fields(line))
    headers = records.filter(col("is_header") & (col("width") <= MAX_COLUMNS))
    max_width = headers.agg(F.max("width")).first()[0] or 1
    fields = _fields(line, max_width, options)

    layouts = _get_valid_layouts(
        headers.select("file", F.slice(fields, 1, col("width")).alias("names")),
        required,
    )
    column_names = _merge_column_names(layouts) or list(required)
    field_indices = transform(
        lit(column_names),
        lambda name: array_position("lowered", lower(name)).cast("int") - 1,
    )
    layouts = layouts.select(
        "file", size("names").alias("expected"), field_indices.alias("places")
    )

    has_invalid_header = col("places").isNull()
    error = when(has_invalid_header, BAD_HEADER).when(
        col("width") != col("expected"), BAD_FIELD_COUNT
    )
    joined_df = records.join(layouts, "file", "left").filter(
        has_invalid_header | ~col("is_header")
    )
    joined_df = joined_df.withColumns({"fault": error, "fields": fields})
    return column_names, joined_df.select(
        "file",
        *(
            get("fields", col("places")[position]).alias(f"field_{position}")
            for position in range(len(column_names))
        ),
        "fault",
        when(col("fault").isNotNull(), line).alias("record"),
    )


def _fields(line: Column, width: int, options: Mapping[str, str]) -> Column:
    """Parse the first ``width`` fields of a record into an array, padded with nulls."""
    field_names = [f"field_{position}" for position in range(width)]
    parsed = from_csv(
        line, ", ".join(f"{name} string" for name in field_names), dict(options)
    )
    return transform(
        array(parsed), lambda record: array(*(record[name] for name in field_names))
    )[0]


def _get_valid_layouts(headers: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the column ``names`` and their lowercase form (``lowered``) for each ``file`` with a valid header.

    An unclosed quote gives a file multiple header records. They are counted using a grouping key that differs from the
    join key, because Spark splits a skewed file across tasks only if both sides of a join come directly from a shuffle.
    """
    files = headers.groupBy(struct("file").alias("key")).agg(
        first("names").alias("names"), count("*").alias("n")
    )
    lowercase_names = transform("names", lambda name: lower(name))
    has_valid_names = forall(
        "names", lambda name: length(name).between(1, MAX_NAME_LENGTH)
    )
    has_unique_names = size(array_distinct(lowercase_names)) == size("names")
    has_required_columns = forall(
        lit(list(required)), lambda name: array_contains(lowercase_names, lower(name))
    )
    valid_df = files.filter(
        (col("n") == 1) & has_valid_names & has_unique_names & has_required_columns
    )
    return valid_df.select("key.file", "names", lowercase_names.alias("lowered"))


def _merge_column_names(layouts: DataFrame) -> list[str]:
    """Deduplicate column names case-insensitively, ordered by earliest position in any header, then alphabetically."""
    exploded_df = layouts.select(posexplode("names").alias("position", "name"))
    columns_df = exploded_df.groupBy(lower("name").alias("key")).agg(
        F.min("position").alias("position"), F.min("name")
    )
    names = [
        name for *_, name in columns_df.orderBy("position", "key").take(MAX_COLUMNS + 1)
    ]
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} different columns")
    return names
