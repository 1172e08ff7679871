"""Parse records from CSV files with multiline quoted fields, splitting each file across tasks.

Spark's built-in reader assigns such a file to a single task, because a split cannot know whether it starts inside quotes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)

FILE_PATH = "_metadata.file_path"
FILE_SIZE = "_metadata.file_size"

# A file path, directory or glob pattern, or a list of them.
Paths = str | list[str]


@dataclass(frozen=True)
class RecordPatterns:
    """Regular expressions for CSV fields and records. A field is quoted only if it starts with a quote.

    Possessive quantifiers keep matching linear and avoid JVM stack overflows, regardless of field length.
    """

    field: str
    record: str
    left_open: str
    separator: str
    quote: str

    @classmethod
    def of(
        cls, separator: str = ",", quote: str = '"', escape: str | None = None
    ) -> RecordPatterns:
        """Build the patterns for a CSV dialect. Embedded quotes are doubled or preceded by the ``escape`` character."""
        sep_re = _escape_regex_char(separator)
        quote_re = _escape_regex_char(quote)
        content = (
            rf"(?:[^{quote_re}{_escape_regex_char(escape)}]++|{_escape_regex_char(escape)}(?s:.))"
            if escape
            else rf"[^{quote_re}]"
        )
        quoted = rf"(?:{quote_re}{content}*+{quote_re})*+"
        field = rf"{quoted}(?:[^{sep_re}\r\n]++|\r(?!\n))*+"
        return cls(
            field,
            # A record ends at the first LF or CRLF outside quotes; empty lines are not records.
            record=rf"(?!\r?\n|\z){field}(?:{sep_re}{field})*+",
            # Matches a line that starts at a record boundary and ends inside a quoted field.
            left_open=rf"\A(?:{quoted}(?!{quote_re})[^{sep_re}]*+{sep_re})*+{quoted}{quote_re}",
            separator=separator,
            quote=quote,
        )

    def ends_inside_quotes(self, line: Column) -> tuple[Column, Column]:
        """Return whether a line ends inside quotes, for both possible start states.

        ``from_outside`` assumes it starts at a record boundary, and ``from_inside`` inside a quoted field.
        """
        prefixed_line = concat(lit(self.quote), line)
        return line.rlike(self.left_open).alias("from_outside"), prefixed_line.rlike(
            self.left_open
        ).alias("from_inside")

    def count_fields(self, record: Column) -> Column:
        return regexp_count(
            concat(record, lit(self.separator)),
            lit(self.field + _escape_regex_char(self.separator)),
        )


def read_lines(
    spark: SparkSession, path: Paths, size_threshold_bytes: int = 0
) -> DataFrame:
    """Read the lines of all files larger than ``size_threshold_bytes``.

    ``value`` is the text up to the LF, and ``line`` also has any trailing CR removed. Within a ``file``, line order
    is given by ``block`` and ``position``.
    """
    lines_df = spark.read.text(path, lineSep="\n").filter(
        col(FILE_SIZE) > size_threshold_bytes
    )
    return lines_df.select(
        col(FILE_PATH).alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        "value",
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def assemble_records(
    lines_df: DataFrame, patterns: RecordPatterns, file_level_cols: Sequence[str] = ()
) -> DataFrame:
    """Reassemble lines read by multiple tasks into one ``file, is_header, line`` row per record.

    Records are counted per file block for both start states, inside and outside quotes. A summary row per block then
    determines its actual start state and record offset. Columns in ``file_level_cols`` are passed through.
    """
    line = col("line")
    lines_df = lines_df.select(
        *("file", "block", "position", "value", *file_level_cols),
        (line != "").alias("filled"),
        *patterns.ends_inside_quotes(line),
    )
    block_window = Window.partitionBy("file", "block").orderBy("position")
    lines_df = _propagate_quote_state(lines_df, block_window)
    ends_record = {
        state: col("filled") & ~col(f"from_{state}") for state in ("outside", "inside")
    }

    blocks_df = lines_df.groupBy("file", "block").agg(
        *(
            max_by(f"from_{state}", "position").alias(f"from_{state}")
            for state in ends_record
        ),
        *(count_if(ends_record[state]).alias(state) for state in ends_record),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    blocks_df = _propagate_quote_state(blocks_df, file_window).withColumn(
        "quoted", lag("from_outside", 1, False).over(file_window)
    )
    record_offset = _sum_preceding_rows(
        when(col("quoted"), col("inside")).otherwise(col("outside")), file_window
    )
    # The lines are already partitioned by block, so this join shuffles only one summary row per block.
    block_starts_df = blocks_df.select(
        "file", "block", "quoted", record_offset.alias("earlier")
    )
    lines_df = lines_df.join(block_starts_df.hint("shuffle_hash"), ["file", "block"])

    is_record_end = when(col("quoted"), ends_record["inside"]).otherwise(
        ends_record["outside"]
    )
    lines_df = lines_df.withColumn(
        "record",
        col("earlier") + _sum_preceding_rows(is_record_end.cast("int"), block_window),
    )
    sorted_lines = sort_array(collect_list(struct("block", "position", "value")))[
        "value"
    ]
    records_df = lines_df.groupBy("file", "record", *file_level_cols).agg(
        array_join(sorted_lines, "\n").alias("text")
    )
    # The pattern drops empty lines and the line terminator, and splits the lines that follow an unclosed quote.
    matches = regexp_extract_all(concat("text", lit("\n")), lit(patterns.record), 0)
    return records_df.select(
        "file",
        *file_level_cols,
        (col("record") == 0).alias("is_header"),
        explode(matches).alias("line"),
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``from_outside`` and ``from_inside`` from per-row values to cumulative values over the window.

    They indicate whether a span of text ends inside quotes when it starts outside or inside them. A row where they
    are equal resets the state to that value; any other row preserves or toggles it.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    df = df.withColumn(
        "flipped",
        count_if(from_outside & ~from_inside).over(cumulative_window) % 2 == 1,
    )
    flipped = col("flipped")
    df = df.withColumn(
        "settled",
        last(when(from_outside == from_inside, from_outside != flipped), True).over(
            cumulative_window
        ),
    )
    initial_states = {"from_outside": False, "from_inside": True}
    states = {
        name: coalesce("settled", lit(in_quotes)) != flipped
        for name, in_quotes in initial_states.items()
    }
    return df.withColumns(states).drop("flipped", "settled")


def _sum_preceding_rows(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"
