"""Tests for custom CSV dialects and extra columns. All data is synthetic; malformed files are intentional."""

from __future__ import annotations

import csv
import io
import logging
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from reviewmill.plans.chain import csv_to_silver
from reviewmill.runtime import session_settings
from reviewmill.sources.csv_dialects import MAX_WHOLE_FILE_BYTES, CsvDialect, read_csv
from tests.support.frames import collect_multiset

SEMICOLON_DIALECT = CsvDialect(";")
TEXT_FRAGMENTS = [*'ab;,|\t\'""\\#é \n\r\x00', "\r\n", "\\N", "null", "Review;Label"]


@pytest.fixture(params=[MAX_WHOLE_FILE_BYTES, 0], ids=["whole", "split"])
def read(request, spark, tmp_path):
    """Yield a CSV reader for tmp_path that either reads each file in a single task or splits every file."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        yield partial(
            read_csv, spark, str(tmp_path), max_whole_file_bytes=request.param
        )


def format_csv(rows: list[tuple], **writer_options) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **writer_options).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("dialect", "style"),
    [
        (SEMICOLON_DIALECT, {"lineterminator": "\n", "quoting": csv.QUOTE_NONNUMERIC}),
        (CsvDialect("\t", "'"), {"lineterminator": "\r\n"}),
        (
            CsvDialect("|", encoding="ISO-8859-1"),
            {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL},
        ),
    ],
)
def test_text_round_trips_in_each_dialect(read, tmp_path, dialect, style):
    rng = random.Random(1)
    rows = [
        (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6))),
            rng.choice([1, 2, None]),
            n,
        )
        for n in range(3000)
    ]
    for part in range(2):
        csv_rows = [("Review", "Label", "number"), *rows[part::2]]
        content = format_csv(
            csv_rows, delimiter=dialect.separator, quotechar=dialect.quote, **style
        )
        (tmp_path / f"{part}.csv").write_text(content, dialect.encoding, newline="")
    with read(dialect) as result:
        assert result.accepted.dtypes == [
            ("review", "string"),
            ("label", "bigint"),
            ("number", "int"),
        ]
        assert collect_multiset(result.accepted) == Counter(
            (text or None, *rest) for text, *rest in rows
        )
        assert result.rejected.isEmpty()


@pytest.mark.parametrize(
    "dialect", [CsvDialect(escape="\\"), CsvDialect(escape="\\", multiline=False)]
)
def test_parses_backslash_escaped_quotes(spark, tmp_path, dialect):
    (tmp_path / "a.csv").write_text(
        '\N{ZERO WIDTH NO-BREAK SPACE}Label,Review\n1,"say \\"hi\\", \\\\ twice"'
    )
    with read_csv(spark, str(tmp_path), dialect) as result:
        assert result.accepted.collect() == [('say "hi", \\ twice', 1)]


def test_text_with_escaped_quotes_round_trips(read, tmp_path):
    rng = random.Random(2)
    rows = [
        ("".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 6))), i)
        for i in range(3000)
    ]
    writer_options = {
        "doublequote": False,
        "escapechar": "\\",
        "quoting": csv.QUOTE_NONNUMERIC,
    }
    (tmp_path / "a.csv").write_text(
        format_csv([("Review", "Label"), *rows], **writer_options), newline=""
    )
    with read(CsvDialect(escape="\\")) as result:
        assert collect_multiset(result.accepted) == Counter(rows)


@pytest.mark.parametrize(
    ("line_end", "first_text"), [("\n", "two\r\nlines"), ("\r\n", "two\nlines")]
)
def test_headerless_files_use_declared_column_order(
    read, tmp_path, line_end, first_text
):
    rows = [(2, first_text), (1, "plain"), ("label", "review"), (1, "one", "too many")]
    (tmp_path / "a.csv").write_text(
        format_csv(rows, lineterminator=line_end), newline=""
    )
    with read(CsvDialect(header="none"), "label bigint, review string") as result:
        assert collect_multiset(result.accepted) == Counter(rows[:2])
        assert collect_multiset(result.rejected, "reason") == Counter(
            [("wrong_type",), ("bad_field_count",)]
        )


def test_null_decimal_and_date_formats_apply_to_declared_and_inferred_columns(
    spark, tmp_path
):
    lines = [
        "Review;Label;Price;Bought;Weight;Sent;Release",
        "1,5 stars;1;12,50;04.03.2025;0,25;05.03.2025;1.5",
        "NULL;NULL;NULL;NULL;NULL;NULL;NULL",
        "a thousand;1;1.000;04.03.2025;1;;",
        "no such day;1;1;31.02.2025;1;;",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    dialect = CsvDialect(
        ";", null_text="NULL", decimal_mark=",", date_format="dd.MM.yyyy"
    )
    with read_csv(
        spark,
        str(tmp_path),
        dialect,
        "review string, label int, price decimal(8,2), bought date",
    ) as result:
        expected_row = (
            "1,5 stars",
            1,
            Decimal("12.50"),
            date(2025, 3, 4),
            0.25,
            date(2025, 3, 5),
            "1.5",
        )
        assert collect_multiset(result.accepted) == Counter([expected_row, (None,) * 7])
        assert collect_multiset(result.rejected, "bad_column") == Counter(
            [("price",), ("bought",)]
        )


def test_rejects_malformed_records_without_widening_types(read, tmp_path):
    content = 'Stars;Review;Label\n5;good;2\n\n4;"two\nlines";unrated\nshifted;3;text;1\nlonely\n;"";\n1;x;2.0'
    (tmp_path / "a.csv").write_text(content)
    with read(SEMICOLON_DIALECT) as result:
        assert collect_multiset(result.accepted) == Counter(
            [("good", 2, 5), (None, None, None)]
        )
        rejected_df = result.rejected.selectExpr(
            "reason", "bad_column", "fields.Review", "record", "right(file, 5) AS file"
        )
        assert collect_multiset(rejected_df) == Counter(
            [
                ("wrong_type", "label", "two\nlines", None, "a.csv"),
                ("wrong_type", "label", "x", None, "a.csv"),
                ("bad_field_count", None, "3", "shifted;3;text;1", "a.csv"),
                ("bad_field_count", None, None, "lonely", "a.csv"),
            ]
        )


def test_infers_narrowest_lossless_type_for_extra_columns(spark, tmp_path):
    columns = {
        "a.b c": ("int", "1", "-2"),
        "large": ("bigint", "1", str(2**40)),
        "price": ("double", "3", "2.5e3"),
        "flag": ("boolean", "TRUE", "false"),
        "day": ("date", "2025-03-04", ""),
        "time": ("timestamp", "1970-01-01 00:01", "1970-01-01T01:02:00+01:00"),
        "zip": ("string", "01234", "99999"),
        "serial": ("string", "1" * 30, "2"),
        "no_day": ("string", "2025-13-45", ""),
        "unused": ("string", "", ""),
    }
    _, *values = zip(*columns.values())
    (tmp_path / "a.csv").write_text(
        format_csv([("review", "label", *columns), *(("x", 1, *row) for row in values)])
    )
    with read_csv(spark, str(tmp_path)) as result:
        assert result.accepted.dtypes[2:] == [
            (name, dtype) for name, (dtype, *_) in columns.items()
        ]
        actual_df = result.accepted.selectExpr(
            "unix_seconds(time) AS second", "day", "zip"
        )
        assert collect_multiset(actual_df) == Counter(
            [(60, date(2025, 3, 4), "01234"), (120, None, "99999")]
        )


def test_mismatched_header_fails_load(read, tmp_path):
    (tmp_path / "a.csv").write_text("Review;Label\ngood;2\n")
    (tmp_path / "b.csv").write_text("Label;Review\n2;1\n")
    with pytest.raises(Exception, match="header does not conform"), read(
        SEMICOLON_DIALECT
    ):
        pass


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("Review,Label", "lacks review, label"),
        ("Review;Label;label", "name of its own"),
        ("x" * 2**21, "too long"),
    ],
    ids=["other separator", "name twice", "no line end"],
)
def test_invalid_header_raises_descriptive_error(spark, tmp_path, header, complaint):
    (tmp_path / "a.csv").write_text(header)
    with pytest.raises(ValueError, match=complaint), read_csv(
        spark, str(tmp_path), SEMICOLON_DIALECT
    ):
        pass


def test_large_multiline_file_is_split_across_tasks(spark, tmp_path):
    rows = [(f"first\nsecond {i}", 1) for i in range(20_000)]
    (tmp_path / "large.csv").write_text(
        format_csv([("Review", "Label"), *rows]), newline=""
    )
    (tmp_path / "small.csv").write_text(
        format_csv([("Review", "Label"), ("small", 2)]), newline=""
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), read_csv(
        spark, str(tmp_path), max_whole_file_bytes=2**15
    ) as result:
        assert collect_multiset(result.accepted) == Counter([*rows, ("small", 2)])
        assert (
            max(
                spark.read.parquet(part_file).count()
                for part_file in result.accepted.inputFiles()
            )
            < len(rows) / 4
        )


def test_csv_to_silver_preserves_extra_columns_and_reports_invalid_rows(
    warehouse, tmp_path, caplog
):
    (tmp_path / "test").mkdir()
    (tmp_path / "train.csv").write_text(
        "Review;Label;Star rating\n<b>Good</b>;2;5\n<b>Good</b>;2;5\n;1;1\nodd;two;3\n"
    )
    with caplog.at_level(logging.INFO, logger="reviewmill"):
        paths = {"train": str(tmp_path / "train.csv"), "test": str(tmp_path / "test")}
        assert csv_to_silver(warehouse, paths, SEMICOLON_DIALECT).collect() == [
            ("train", 3, 0, 1),
            ("test", 0, 0, 0),
        ]
    assert collect_multiset(
        warehouse.read("silver_train"), "review", "label_idx", "Star rating"
    ) == {("Good", 1, 5): 1}
    assert collect_multiset(warehouse.read("csv_rejects"), "split_name", "reason") == {
        ("train", "wrong_type"): 1
    }
    assert warehouse.read("silver_test").isEmpty()
    assert "wrong_type" in caplog.text and "empty_reviews" in caplog.text
