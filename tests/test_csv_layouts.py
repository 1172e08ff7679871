"""Tests for CSV directories with differing headers. All data is synthetic; malformed files are intentional."""

from __future__ import annotations

import gzip
import random
from collections import Counter

import pytest

from reviewmill.cli import main
from reviewmill.runtime import session_settings
from reviewmill.sources import csv_layouts
from reviewmill.sources.csv_dialects import CsvDialect, read_csv
from tests.support.frames import collect_multiset
from tests.test_csv_dialects import TEXT_FRAGMENTS, format_csv

OWN_HEADER_DIALECT = CsvDialect(";", header="own")
COLUMNS = ("review", "label", "stars", "title")


def test_detects_header_and_line_ending_per_file(spark, tmp_path):
    rng, expected = random.Random(1), Counter()

    def generate_text() -> str | None:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6))) or None

    for file_index in range(12):
        file_columns = [*COLUMNS[:2], *rng.sample(COLUMNS[2:], file_index % 3)]
        rng.shuffle(file_columns)
        rows = [
            dict(
                zip(
                    COLUMNS,
                    (generate_text(), rng.choice([1, 2, None]), n, generate_text()),
                )
            )
            for n in range(60 * file_index)
        ]
        header = [rng.choice([name, name.upper()]) for name in file_columns]
        csv_rows = [header, *([row[name] for name in file_columns] for row in rows)]
        content = format_csv(
            csv_rows, delimiter=";", lineterminator=rng.choice(["\n", "\r\n"])
        )
        (tmp_path / f"{file_index}.csv").write_text(
            content, rng.choice(["utf-8", "utf-8-sig"]), newline=""
        )
        expected.update(
            tuple(row[name] if name in file_columns else None for name in COLUMNS)
            for row in rows
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        with read_csv(spark, str(tmp_path), OWN_HEADER_DIALECT) as result:
            assert len(result.accepted.columns) == len(COLUMNS)
            assert collect_multiset(result.accepted, *COLUMNS) == expected
            assert result.rejected.isEmpty()


def test_invalid_header_rejects_entire_file_and_adds_no_columns(spark, tmp_path):
    invalid_files = {
        "lacks": ["Review;Stars", "fine;5"],
        "twice": ["Review;Label;LABEL", "fine;1;2"],
        "unnamed": ["Review;Label;", "fine;1;x"],
        "unclosed": ['"Review;Label', "Review;Label"],
        "headless": ["fine;2"],
    }
    for name, lines in invalid_files.items():
        (tmp_path / name).write_text("\n".join(lines))
    (tmp_path / "empty").write_text("")
    (tmp_path / "good").write_text('\nLabel;Review\n2;"a;b"\nLabel;Review\n1;a;b\n1\n')

    with read_csv(spark, str(tmp_path), OWN_HEADER_DIALECT) as result:
        assert result.accepted.collect() == [("a;b", 2)]
        rejects = collect_multiset(
            result.rejected.selectExpr(
                "substring_index(file, '/', -1) AS name", "reason", "record"
            )
        )
    expected = [
        (name, "bad_header", line)
        for name, lines in invalid_files.items()
        for line in lines
    ]
    expected += [
        ("good", "wrong_type", None),
        ("good", "bad_field_count", "1;a;b"),
        ("good", "bad_field_count", "1"),
    ]
    assert rejects == Counter(expected)


def test_empty_directory_uses_declared_schema(spark, tmp_path):
    with read_csv(spark, str(tmp_path), OWN_HEADER_DIALECT) as result:
        assert result.accepted.dtypes == [("review", "string"), ("label", "bigint")]
        assert result.accepted.isEmpty() and result.rejected.isEmpty()


def test_raises_when_merged_headers_exceed_max_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_layouts, "MAX_COLUMNS", 3)
    for name in ("a", "b"):
        (tmp_path / name).write_text(f"Review;Label;{name}")
    with pytest.raises(ValueError, match="more than 3"), read_csv(
        spark, str(tmp_path), OWN_HEADER_DIALECT
    ):
        pass


def test_column_added_in_later_files_propagates_to_silver(warehouse, tmp_path):
    (tmp_path / "march.csv").write_text("Review,Label\n<i>Fine</i>,2\n")
    (tmp_path / "april.csv.gz").write_bytes(
        gzip.compress(b"Label,Stars,Review\r\n1,2,Poor\r\n1,-,Bad\r\n")
    )
    warehouse_args = [
        "--namespace",
        warehouse.namespace,
        "--location",
        warehouse.location,
    ]
    main(
        [
            "intake",
            *warehouse_args,
            "--train",
            str(tmp_path),
            "--header",
            "own",
            "--null-text=-",
        ]
    )
    silver_rows = collect_multiset(
        warehouse.read("silver_train"), "review", "label_idx", "Stars"
    )
    assert silver_rows == Counter([("Fine", 1, None), ("Poor", 0, 2), ("Bad", 0, None)])
