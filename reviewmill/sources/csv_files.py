"""Read and validate labelled reviews from CSV: uploads read as whole files, and large exports split across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    get,
    length,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substr,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from reviewmill.sources.csv_records import (
    FILE_PATH,
    RecordPatterns,
    assemble_records,
    read_lines,
)
from reviewmill.sources.storage import materialize_for_application

# Expected header names of a labelled file. Quotes inside fields are escaped by doubling them.
TEXT_HEADER = "Review"
LABEL_HEADER = "Label"

OK = "ok"
EMPTY = "empty"
BAD_HEADER = "bad_header"
BAD_FIELD_COUNT = "bad_field_count"
BAD_LABEL = "bad_label"

_PATTERNS = RecordPatterns.of()
_QUOTED_FIELD_PATTERN = r'\A(?:"[^"]*+")++\z'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_BYTE_ORDER_MARK = "\ufeff"
_PARENT_FOLDER_PATTERN = r"/(?:split_name=)?([^/]+)/[^/]+$"


def validate_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read large CSV files into ``file, review, label, reason, rejected``, using the rules of ``validate_uploads``.

    Each file's header determines its column order, lines end in LF or CRLF, and review text is preserved verbatim.
    A first parallel pass over the lines materializes a table of file layouts. The second pass also splits every file
    across tasks. If a file has multiline fields, its lines are shuffled to reassemble the records.
    A single record must fit in one task.
    """
    lines = read_lines(spark, path)
    line = col("line")
    layouts = materialize_for_application(
        _detect_file_layouts(lines.filter(line != ""))
    )
    rejected_files = layouts.filter("NOT known").select(
        "file", lit(BAD_HEADER).alias("reason"), "header"
    )
    lines = lines.join(layouts.filter("known").drop("known"), "file")

    # A record identical to the header can only be distinguished by position, so those lines need ordering too.
    needs_ordering = col("multiline") | (line == col("header"))
    assembled_df = assemble_records(
        lines.filter(needs_ordering), _PATTERNS, ["label_first"]
    ).filter("NOT is_header")
    single_line_df = lines.filter(~needs_ordering & (line != "")).select(
        "file", "label_first", "line"
    )
    records = _with_parsed_fields(
        single_line_df.unionByName(assembled_df.drop("is_header")), "line"
    )
    validated_df = records.select(
        "file", *_build_validation_columns(col("label_first"), lit(None))
    )
    return validated_df.unionByName(
        rejected_files.withColumnRenamed("header", "rejected"), allowMissingColumns=True
    )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every CSV file under ``folder`` into ``upload_id, split_name, content``.

    The upload ID is the file path, and the split name comes from the parent folder (``train`` or
    ``split_name=train``). Files are read whole because each has its own header and column order.
    """
    return load_whole_files(spark.read.option("recursiveFileLookup", True), folder)


def load_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Load whole files with a batch or streaming reader, returning the same schema as ``read_uploads``."""
    files = reader.schema("value string").text(folder, wholetext=True)
    path = col(FILE_PATH)
    # The name is percent-encoded once as part of a URI, and again if Spark wrote it as a partition value.
    split_name = _percent_decode(
        _percent_decode(regexp_extract(path, _PARENT_FOLDER_PATTERN, 1))
    )
    return files.select(
        path.alias("upload_id"),
        split_name.alias("split_name"),
        col("value").alias("content"),
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Parse and validate the whole CSV files in the ``content`` column, returning one row per record.

    The other columns of ``uploads`` are passed through, and these are added:

    ``status``      file-level status: ``ok``, ``empty`` or ``bad_header``
    ``record_pos``  zero-based record index within the file; a file with no records gets one row with null
    ``review``      the review text, verbatim; null for an empty field
    ``label``       any 64-bit integer; null for an empty field
    ``reason``      why the file or record was rejected; null otherwise
    ``rejected``    the rejected record, or the header of the rejected file

    Requires no shuffle and supports streaming input.
    """
    passthrough_columns = [name for name in uploads.columns if name != "content"]
    content = col("content")
    without_bom = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    files = uploads.select(
        *passthrough_columns,
        regexp_extract_all(without_bom, lit(_PATTERNS.record), 0).alias("lines"),
    )
    files = _with_header_flags(files.withColumn("header", get("lines", 0)))
    files = files.withColumn(
        "status",
        when(col("header").isNull(), EMPTY)
        .when(col("known"), OK)
        .otherwise(BAD_HEADER),
    )

    is_ok = col("status") == OK
    data_lines = when(is_ok, F.slice("lines", 2, array_size("lines")))
    records = files.select(
        *passthrough_columns,
        "status",
        "header",
        "label_first",
        posexplode_outer(data_lines).alias("record_pos", "line"),
    )
    records = _with_parsed_fields(
        records.withColumn("line", when(is_ok, col("line")).otherwise(col("header"))),
        "line",
    )
    return records.select(
        *passthrough_columns,
        "status",
        "record_pos",
        *_build_validation_columns(col("label_first"), when(~is_ok, col("status"))),
    )


def is_accepted() -> Column:
    """Return a predicate for the ``validate_uploads`` rows that should be loaded into a raw table."""
    return col("record_pos").isNotNull() & col("reason").isNull()


def is_rejected() -> Column:
    """Return a predicate for the ``validate_uploads`` rows that represent a rejected file or record."""
    return col("reason").isNotNull()


def _percent_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def _with_parsed_fields(df: DataFrame, line_col: str) -> DataFrame:
    """Parse ``line_col`` into ``first`` and ``second`` (null if empty), and set ``has_two`` if it has two fields."""
    df = df.withColumn("first", regexp_extract(line_col, rf"\A{_PATTERNS.field}", 0))
    df = df.withColumn("second", substr(line_col, length("first") + 2))
    has_two_fields = (length("first") < length(line_col)) & col("second").rlike(
        rf"\A{_PATTERNS.field}\z"
    )
    return df.withColumns(
        {
            "has_two": has_two_fields,
            "first": _unquote_field("first"),
            "second": _unquote_field("second"),
        }
    )


def _unquote_field(col_name: str) -> Column:
    field = col(col_name)
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'),
        when(field.rlike(_QUOTED_FIELD_PATTERN), unquoted).otherwise(field),
    )


def _header_matches(first: str, second: str) -> Column:
    return (
        col("has_two")
        & col("first").eqNullSafe(first)
        & col("second").eqNullSafe(second)
    )


def _with_header_flags(files: DataFrame) -> DataFrame:
    """Add the flags ``known`` (the ``header`` is valid) and ``label_first`` (the label is the first column)."""
    label_first = _header_matches(LABEL_HEADER, TEXT_HEADER)
    is_valid_header = label_first | _header_matches(TEXT_HEADER, LABEL_HEADER)
    return _with_parsed_fields(files, "header").withColumns(
        {"known": is_valid_header, "label_first": label_first}
    )


def _build_validation_columns(label_first: Column, file_error: Column) -> list[Column]:
    """Build the ``review, label, reason, rejected`` columns from a ``line`` and its parsed fields."""
    text = when(label_first, col("second")).otherwise(col("first"))
    label_text = when(label_first, col("first")).otherwise(col("second"))
    label = when(label_text.rlike(_INTEGER_PATTERN), label_text.try_cast("bigint"))
    record_error = when(~col("has_two"), BAD_FIELD_COUNT).when(
        label_text.isNotNull() & label.isNull(), BAD_LABEL
    )
    reason = coalesce(file_error, record_error)
    return [
        when(reason.isNull(), text).alias("review"),
        when(reason.isNull(), label).alias("label"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("line")).alias("rejected"),
    ]


def _detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header, header flags and whether any quoted field spans multiple lines."""
    files = lines.groupBy("file").agg(
        min_by("line", struct("block", "position")).alias("header"),
        bool_or(col("line").rlike(_PATTERNS.left_open)).alias("multiline"),
    )
    return _with_header_flags(files).select(
        "file", "header", "multiline", "known", "label_first"
    )
