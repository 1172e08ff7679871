"""Read CSV files with any dialect and schema using Spark's built-in parser.

Every field is first read as a string, so that malformed records lose no data. The declared columns are then
validated against their types, and the types of the extra columns are inferred from valid records only: a single
misaligned record must not widen a numeric column to string.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    decode,
    from_csv,
    inline,
    lit,
    lower,
    map_from_arrays,
    raise_error,
    regexp_replace,
    substring,
    translate,
    try_to_date,
    when,
)
from pyspark.sql.types import StructType

from reviewmill.sources.csv_files import BAD_FIELD_COUNT
from reviewmill.sources.csv_layouts import align_by_header
from reviewmill.sources.csv_records import (
    FILE_PATH,
    FILE_SIZE,
    Paths,
    RecordPatterns,
    assemble_records,
    read_lines,
)
from reviewmill.sources.storage import scratch_table

REVIEW_SCHEMA = "review string, label bigint"
REJECTED_SCHEMA = "file string, reason string, bad_column string, fields map<string, string>, record string"

WRONG_TYPE = "wrong_type"

# The files in a load either share one header, each have their own, or have no header.
HEADER_MODES = SAME_HEADER, OWN_HEADER, NO_HEADER = "same", "own", "none"

# Multiline files above this size are split across tasks, at the cost of shuffling their lines.
MAX_WHOLE_FILE_BYTES = 256 * 2**20

MAX_HEADER_BYTES = 2**20
MAX_FIRST_RECORD_LINES = 2**14

# In these encodings, byte 10 is always a line feed and vice versa, so files can safely be split on it.
ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII")

# Candidate types for extra columns, narrowest first, with the pattern their values must match. Numbers with leading
# zeros and integers too long for a double remain strings: they are identifiers, and casting would lose digits.
_INTEGER_PATTERN = r"-?(0|[1-9][0-9]*)"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_INFERENCE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"-?(0|[1-9][0-9]{0,14})(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN}([T ][0-9:.]+(Z|[-+][0-9:]+)?)?",
}

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. Inside a quoted field, a quote is escaped by doubling it or with ``escape``, if set.

    Set ``multiline=False`` if no field contains a line feed; files of any size are then split without a shuffle.
    ``header`` is one of ``HEADER_MODES``. Empty fields and fields equal to ``null_text`` are null. ``decimal_mark``
    is the decimal separator, and ``date_format`` is a Spark datetime pattern such as ``dd.MM.yyyy``.
    """

    separator: str = ","
    quote: str = '"'
    escape: str | None = None
    encoding: str = "UTF-8"
    multiline: bool = True
    header: str = SAME_HEADER
    null_text: str = ""
    decimal_mark: str = "."
    date_format: str | None = None

    def __post_init__(self) -> None:
        special_chars = [
            self.separator,
            self.quote,
            *([] if self.escape is None else [self.escape]),
        ]
        if any(len(char) != 1 or char in "\r\n" for char in special_chars) or len(
            set(special_chars)
        ) < len(special_chars):
            raise ValueError(
                "separator, quote and escape must be different single characters, and no line ends"
            )
        if self.encoding.upper() not in ENCODINGS:
            raise ValueError(f"encoding must be one of {', '.join(ENCODINGS)}")
        if self.header not in HEADER_MODES:
            raise ValueError(f"header must be one of {', '.join(HEADER_MODES)}")
        if self.decimal_mark not in (".", ","):
            raise ValueError("decimal_mark must be a point or a comma")

    @property
    def patterns(self) -> RecordPatterns:
        return RecordPatterns.of(self.separator, self.quote, self.escape)

    def standardized(self, text: Column, data_type: str) -> Column:
        """Normalize a field to its type's SQL format. With a decimal comma, numbers containing a point won't cast."""
        if self.decimal_mark == "," and data_type.startswith(
            ("float", "double", "decimal")
        ):
            return translate(text, ",.", ".,")
        if self.date_format and data_type == "date":
            return try_to_date(text, self.date_format).cast("string")
        return text

    def parser_options(self, line_ending: str) -> dict[str, str]:
        return {
            "sep": self.separator.replace("\\", "\\\\"),
            "quote": self.quote,
            "escape": self.escape or self.quote,
            # This defaults to NUL, which would drop any NUL character that precedes a quote.
            "charToEscapeQuoteEscaping": self.escape or self.quote,
            "encoding": self.encoding,
            "multiLine": str(self.multiline),
            # Without an explicit line separator, the parser normalizes line endings inside quoted fields.
            "lineSep": line_ending,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }


@dataclass(frozen=True)
class CsvLoadResult:
    """The accepted and rejected records of a CSV load.

    ``accepted`` has the declared columns, followed by the extra columns under their header names. ``rejected`` has
    the ``file``, a ``reason``, the first ``bad_column`` if a cast failed, the ``fields`` as a map of name to string,
    and the raw ``record`` if its field count is wrong or its file has no valid header.
    """

    accepted: DataFrame
    rejected: DataFrame


@contextmanager
def read_csv(
    spark: SparkSession,
    path: Paths,
    dialect: CsvDialect = CsvDialect(),
    declared: str = REVIEW_SCHEMA,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    infer_types: bool = True,
) -> Iterator[CsvLoadResult]:
    """Parse the file or folder at ``path`` once and yield its records, which are valid until the context exits.

    ``declared`` is a DDL schema, matched to the header regardless of order and case. Empty fields, quoted or not, are
    null; other strings are preserved verbatim. Timestamps without a time zone are UTC. If there are no files, both
    DataFrames are empty. With ``infer_types=False``, extra columns remain strings. The ``header`` modes are:

    - same: all files must have the same header and line ending (LF or CRLF), or the read fails.
    - own: headers and line endings may differ between files, at the cost of shuffling all lines. Columns missing
      from a file are null in its records, and if a declared column is missing, each of its records is rejected.
    - none: all files have exactly the declared columns, in that order, and the same line ending.
    """
    declared_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(declared)
    }
    with ExitStack() as stack:
        if dialect.header == OWN_HEADER:
            with scratch_table(
                _read_multiline_records(spark, path, dialect)
            ) as unparsed_df:
                header, aligned_df = align_by_header(
                    unparsed_df,
                    list(declared_types),
                    dialect.patterns,
                    dialect.parser_options("\n"),
                )
                records = stack.enter_context(scratch_table(aligned_df))
        else:
            header, line_ending = _detect_shared_layout(
                spark, path, dialect, list(declared_types)
            )
            parsed_df = _read_string_fields(
                spark, path, dialect, header, line_ending, max_whole_file_bytes
            )
            records = stack.enter_context(scratch_table(parsed_df))
        yield _validate_and_cast_records(
            records, header, declared_types, dialect, infer_types
        )


def _validate_and_cast_records(
    records: DataFrame,
    header: list[str],
    declared_types: dict[str, str],
    dialect: CsvDialect,
    infer_types: bool,
) -> CsvLoadResult:
    """Validate and cast string records using ``declared_types``, optionally inferring the types of extra columns."""
    lowercase_header = [name.lower() for name in header]

    def get_field(name: str) -> Column:
        text = col(f"field_{lowercase_header.index(name.lower())}")
        return when(~text.isin("", dialect.null_text), text)

    def cast_field(name: str, data_type: str) -> Column:
        return _typed(dialect.standardized(get_field(name), data_type), data_type)

    cast_failures = (
        when(get_field(name).isNotNull() & cast_field(name, data_type).isNull(), name)
        for name, data_type in declared_types.items()
    )
    records = records.withColumn(
        "bad_column", when(col("fault").isNull(), coalesce(*cast_failures))
    )
    reason = coalesce("fault", when(col("bad_column").isNotNull(), WRONG_TYPE))
    valid_df = records.filter(reason.isNull())
    invalid_df = records.filter(reason.isNotNull())

    extra_fields = {
        name: get_field(name)
        for name in header
        if name.lower() not in map(str.lower, declared_types)
    }
    all_types = declared_types | (
        _infer_types(valid_df, extra_fields, dialect)
        if infer_types
        else dict.fromkeys(extra_fields, "string")
    )
    fields_by_name = map_from_arrays(lit(header), array(*map(get_field, header)))
    return CsvLoadResult(
        valid_df.select(
            *(
                cast_field(name, data_type).alias(name)
                for name, data_type in all_types.items()
            )
        ),
        invalid_df.select(
            "file",
            reason.alias("reason"),
            "bad_column",
            fields_by_name.alias("fields"),
            "record",
        ),
    )


def _detect_shared_layout(
    spark: SparkSession, path: Paths, dialect: CsvDialect, declared: list[str]
) -> tuple[list[str], str]:
    """Return the column names and line ending that all files must share."""
    if dialect.header == NO_HEADER:
        return declared, _detect_line_ending(spark, path, dialect)
    header, line_ending = _read_first_header(spark, path, dialect)
    header = header or declared
    lowercase_header = [name.lower() for name in header]
    if "" in lowercase_header or len(
        {*lowercase_header, _CORRUPT_RECORD_COLUMN}
    ) <= len(header):
        raise ValueError(
            f"the header in {path} needs a name of its own for each column, but has {header}"
        )
    if missing := [name for name in declared if name.lower() not in lowercase_header]:
        raise ValueError(
            f"the header in {path} lacks {', '.join(missing)}; in this dialect it reads {header}"
        )
    return header, line_ending


def _detect_line_ending(spark: SparkSession, path: Paths, dialect: CsvDialect) -> str:
    """Return the first unquoted line ending in one of the files, or LF if the sampled lines have none."""
    lines = _read_decoded_lines(spark, path, dialect).filter("block = 0")
    quote_states = lines.select(
        *dialect.patterns.ends_inside_quotes(col("line")), col("value").endswith("\r")
    )
    in_quotes = False
    for state_if_unquoted, state_if_quoted, ends_with_cr in quote_states.take(
        MAX_FIRST_RECORD_LINES
    ):
        in_quotes = state_if_quoted if in_quotes else state_if_unquoted
        if not in_quotes:
            return "\r\n" if ends_with_cr else "\n"
    return "\n"


def _read_first_header(
    spark: SparkSession, path: Paths, dialect: CsvDialect
) -> tuple[list[str], str]:
    """Return the column names and line ending from one file's first line, reading only the start of that file."""
    lines = spark.read.text(path, lineSep="\n").filter("_metadata.file_block_start = 0")
    line_prefix = substring(col("value").cast("binary"), 1, MAX_HEADER_BYTES + 1)
    first_row = lines.filter(~col("value").isin("", "\r")).select(line_prefix).first()
    if first_row is None:
        return [], "\n"
    if len(first_row[0]) > MAX_HEADER_BYTES:
        raise ValueError(
            f"the first line in {path} is too long for a header; lines must end in LF or CRLF"
        )
    line = first_row[0].decode(dialect.encoding, "replace")
    names = next(
        csv.reader(
            [line],
            delimiter=dialect.separator,
            quotechar=dialect.quote,
            escapechar=dialect.escape,
        )
    )
    return names, "\r\n" if line.endswith("\r") else "\n"


def _read_string_fields(
    spark: SparkSession,
    path: Paths,
    dialect: CsvDialect,
    header: list[str],
    line_ending: str,
    max_whole_file_bytes: int,
) -> DataFrame:
    """Read ``file`` and a ``field_<position>`` per column, plus ``fault`` and ``record`` for a wrong field count."""
    options = dialect.parser_options(line_ending)
    field_names = [f"field_{position}" for position in range(len(header))]
    schema = ", ".join(
        f"`{name.replace('`', '``')}` string"
        for name in (*header, _CORRUPT_RECORD_COLUMN)
    )
    has_header = dialect.header != NO_HEADER
    csv_df = (
        spark.read.options(**options, header=has_header, enforceSchema=False)
        .schema(schema)
        .csv(path)
    )
    if len(csv_df.columns) > len(header) + 1:
        raise ValueError(
            f"{path} is partitioned by {csv_df.columns[len(header) + 1 :]}; load each folder by itself"
        )

    if dialect.multiline:
        csv_df = csv_df.filter(col(FILE_SIZE) <= max_whole_file_bytes)
    records = csv_df.select(FILE_PATH, "*").toDF("file", *field_names, "record")
    if dialect.multiline:
        large_files_df = _read_multiline_records(
            spark, path, dialect, larger_than=max_whole_file_bytes
        )
        large_files_df = large_files_df.select(
            "file", "is_header", inline(array(from_csv("line", schema, options)))
        )
        large_files_df = large_files_df.toDF(
            "file", "is_header", *field_names, "record"
        )
        records = records.union(
            _validate_and_drop_header(large_files_df, field_names, header)
            if has_header
            else large_files_df.drop("is_header")
        )

    corrupt_record = regexp_replace("record", r"\A[\r\n]+|[\r\n]+\z", "")
    return records.withColumns(
        {
            "record": corrupt_record,
            "fault": when(corrupt_record.isNotNull(), BAD_FIELD_COUNT),
        }
    )


def _read_multiline_records(
    spark: SparkSession, path: Paths, dialect: CsvDialect, larger_than: int = 0
) -> DataFrame:
    return assemble_records(
        _read_decoded_lines(spark, path, dialect, larger_than), dialect.patterns
    )


def _read_decoded_lines(
    spark: SparkSession, path: Paths, dialect: CsvDialect, larger_than: int = 0
) -> DataFrame:
    lines = read_lines(spark, path, larger_than)
    if dialect.encoding.upper() == "UTF-8":
        return lines
    return lines.withColumns(
        {name: decode(name, dialect.encoding) for name in ("value", "line")}
    )


def _validate_and_drop_header(
    records: DataFrame, field_names: list[str], header: list[str]
) -> DataFrame:
    """Drop the first record of each file, failing like Spark's CSV reader if it is not the expected header."""
    actual_names = array(*(lower(name) for name in field_names))
    matches_header = (
        actual_names.eqNullSafe(lit([name.lower() for name in header]))
        & col("record").isNull()
    )
    header_error = raise_error(
        concat(lit("CSV header does not conform to the schema in "), "file")
    )
    return records.filter(
        when(~col("is_header"), True)
        .when(matches_header, False)
        .otherwise(header_error)
    ).drop("is_header")


def _typed(text: Column, data_type: str) -> Column:
    """Cast a string field to ``data_type``, returning null if the cast fails."""
    if data_type != "timestamp":
        return text.try_cast(data_type)
    return coalesce(
        *(
            concat(text, lit(suffix)).try_cast(data_type)
            for suffix in ("Z", "T00:00:00Z", ":00Z", "")
        )
    )


def _infer_types(
    records: DataFrame, fields: dict[str, Column], dialect: CsvDialect
) -> dict[str, str]:
    """Infer the narrowest type that matches all values of each field. All-null fields default to string."""

    def all_values_match(text: Column, data_type: str) -> Column:
        normalized = dialect.standardized(text, data_type)
        matches_type = (
            normalized.rlike(rf"\A{_TYPE_INFERENCE_PATTERNS[data_type]}\z")
            & _typed(normalized, data_type).isNotNull()
        )
        return bool_and(when(text.isNotNull(), matches_type))

    def infer_narrowest_type(text: Column) -> Column:
        return coalesce(
            *(
                when(all_values_match(text, data_type), data_type)
                for data_type in _TYPE_INFERENCE_PATTERNS
            ),
            lit("string"),
        )

    return (
        dict(
            zip(
                fields, records.agg(*map(infer_narrowest_type, fields.values())).first()
            )
        )
        if fields
        else {}
    )
