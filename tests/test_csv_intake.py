"""Tests for streaming CSV ingestion with custom dialects. All data is synthetic; malformed files are intentional."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import StreamingQueryException

from reviewmill.cli import main
from reviewmill.operators.layers import to_bronze, to_silver
from reviewmill.plans.uploads import DIALECT_REJECTS_TABLE
from reviewmill.sources.csv_dialects import CsvDialect
from reviewmill.streaming.csv_intake import start_csv_ingestion
from reviewmill.streaming.sinks import await_queries
from tests.support.frames import collect_multiset, create_df


def test_ingests_any_file_name_and_layout_once_and_preserves_columns(
    warehouse, tmp_path
):
    def run_ingestion() -> list[tuple]:
        warehouse_args = [
            "--namespace",
            warehouse.namespace,
            "--location",
            warehouse.location,
        ]
        main(["follow", *warehouse_args, "--train", str(tmp_path), "--separator", ";"])
        return sorted(map(tuple, warehouse.read("raw_train").collect()))

    (tmp_path / "empty.csv").touch()
    assert run_ingestion() == []

    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a [1], {50%} *.csv").write_text(
        'Review;Label\n"two\nlines";2\nunrated;two\n'
    )
    (tmp_path / "wider.csv.gz").write_bytes(
        gzip.compress(b"Shop.Code;LABEL;further;review\r\n007;1;x;a\r\n;;;b\r\n")
    )
    (tmp_path / "wrong.csv").write_text("Text;Stars\n")
    expected = [
        ("a", 1, {"shop.code": "007", "further": "x"}),
        ("b", None, {}),
        ("two\nlines", 2, {}),
    ]
    assert run_ingestion() == run_ingestion() == expected
    rejects = collect_multiset(
        warehouse.read(DIALECT_REJECTS_TABLE), "split_name", "reason", "bad_column"
    )
    assert rejects == {
        ("train", "wrong_type", "label"): 1,
        ("train", "bad_header", None): 1,
    }
    silver_df = to_silver(to_bronze(warehouse.read("raw_train"), "train"))
    assert {row.review: row.further for row in silver_df.collect()} == {
        "a": expected[0][2],
        "two lines": {},
    }


def test_ingestion_is_exactly_once_after_failure_between_table_writes(
    warehouse, tmp_path, monkeypatch
):
    def run_ingestion() -> None:
        await_queries(
            [
                start_csv_ingestion(
                    warehouse,
                    "test",
                    str(tmp_path),
                    CsvDialect(header="none"),
                    max_batch_files=1,
                )
            ]
        )

    def fail_on_rejects(
        table, rows, token, original_append=warehouse.append_once
    ) -> None:
        if table == DIALECT_REJECTS_TABLE:
            raise OSError("the storage went away")
        original_append(table, rows, token)

    for name in "ab":
        (tmp_path / name).write_text("same,1\nshort\n")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(warehouse, "append_once", fail_on_rejects)
        run_ingestion()
    assert warehouse.read("raw_test").count() == 1

    run_ingestion()
    assert collect_multiset(warehouse.read("raw_test"), "review", "label") == {
        ("same", 1): 2
    }
    assert collect_multiset(warehouse.read(DIALECT_REJECTS_TABLE), "record") == {
        ("short",): 2
    }


def test_incompatible_schema_raises_at_startup(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="may be called further"):
        start_csv_ingestion(
            warehouse, "train", str(tmp_path), declared="review string, Further int"
        )
    warehouse.replace("raw_train", create_df(spark, [("loaded by another job", 1)]))
    with pytest.raises(ValueError, match="these files need"):
        start_csv_ingestion(warehouse, "train", str(tmp_path))
