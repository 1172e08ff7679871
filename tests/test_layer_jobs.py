"""Tests for refresh, resume and merge jobs on the bronze, silver and gold tables."""

from __future__ import annotations

import logging
import re
from collections import Counter

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from reviewmill.operators.layers import GOLD_COLUMNS
from reviewmill.operators.merge import unseen
from reviewmill.plans import merges
from reviewmill.plans.layers import (
    describe_layers,
    refresh_layers,
    report_layers,
    write_gold_from_raw,
)
from reviewmill.plans.merges import (
    KeyTable,
    merge_into_gold,
    stored_keys,
    list_superseded_key_dirs,
)
from reviewmill.queries import layers as layer_queries
from reviewmill.runtime import session_settings
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.storage import FileStore
from reviewmill.sources.warehouse import Warehouse
from tests.support import datasets, plain
from tests.support.frames import collect_multiset, create_df, get_executed_plan

TABLES = [
    f"{layer}_{split}"
    for layer in ("bronze", "silver", "gold")
    for split in ("train", "test")
]


@pytest.fixture
def sources(spark, warehouse, odd_folder):
    return InputTables(spark, odd_folder).link_raw_splits(warehouse)


def assert_gold_is_complete(warehouse, input_dir):
    for split in ("train", "test"):
        expected = Counter(plain.silver(plain.table(input_dir, f"reviews_{split}")))
        assert (
            collect_multiset(warehouse.read(f"gold_{split}"), "review", "label")
            == expected
        )


def test_second_refresh_replaces_all_tables_with_same_rows(
    warehouse, sources, odd_folder
):
    refresh_layers(warehouse, sources)
    initial_summary = collect_multiset(describe_layers(warehouse, sources))
    refresh_layers(warehouse, sources)
    assert collect_multiset(describe_layers(warehouse, sources)) == initial_summary
    assert [len(warehouse.superseded(table)) for table in TABLES] == [1] * 6
    assert_gold_is_complete(warehouse, odd_folder)
    assert (
        warehouse.read("gold_train")
        .filter("NOT (_ingestion_ts < _silver_ts AND _silver_ts < _gold_ts)")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "last", ["bronze_train", "silver_train", "silver_test", "gold_test"]
)
def test_resumed_refresh_writes_only_missing_tables(
    warehouse, sources, odd_folder, last
):
    refresh_layers(warehouse, sources, run_id="monday", stop_after=last)
    assert [table for table in TABLES if warehouse.exists(table)] == TABLES[
        : TABLES.index(last) + 1
    ]
    refresh_layers(warehouse, sources, run_id="monday")
    assert not any(warehouse.superseded(table) for table in TABLES)
    assert_gold_is_complete(warehouse, odd_folder)


def test_resumed_refresh_rebuilds_downstream_of_table_replaced_by_another_run(
    warehouse, sources
):
    refresh_layers(warehouse, sources, run_id="monday")
    refresh_layers(
        warehouse, sources, ["silver"], run_id="repair", stop_after="silver_train"
    )
    refresh_layers(warehouse, sources, run_id="monday")
    assert [len(warehouse.superseded(table)) for table in TABLES] == [0, 0, 2, 0, 1, 0]


def test_reports_are_logged_and_returned(warehouse, sources, odd_folder, caplog):
    refresh_layers(warehouse, sources)
    with caplog.at_level(logging.INFO, logger="reviewmill"):
        reports = report_layers(warehouse)
    assert all(title in caplog.text for title in reports)
    assert [
        len(rows) for title, rows in reports.items() if title.endswith("sample")
    ] == [5] * 4
    silver_rows = plain.silver(plain.table(odd_folder, "reviews_train"))
    assert sum(row.n_rows for row in reports["gold train balance"]) == len(silver_rows)


def test_report_is_not_truncated_with_many_labels(spark, warehouse):
    rows = [
        ("x" * length, label) for label in range(15) for length in (1, 100, 500, 1000)
    ]
    write_gold_from_raw(
        warehouse, dict.fromkeys(("train", "test"), create_df(spark, rows))
    )
    assert len(report_layers(warehouse, ["gold"])["gold train buckets"]) == 60


@pytest.mark.parametrize(
    ("query", "title"),
    [
        (layer_queries.bronze_ingest, "bronze audit"),
        (layer_queries.silver_refresh, "silver train lengths"),
        (layer_queries.gold_refresh, "gold train buckets"),
    ],
)
def test_each_layer_query_logs_its_report(spark, odd_folder, caplog, query, title):
    with caplog.at_level(logging.INFO, logger="reviewmill"):
        query(spark, odd_folder)
    assert title in caplog.text


def test_replacing_managed_tables_requires_take_over_and_preserves_files(
    spark, warehouse, sources, odd_folder
):
    for table in ("silver_train", "gold_test", "unrelated"):
        spark.range(3).write.saveAsTable(warehouse.qualified(table))
    old_files = warehouse.read("gold_test").inputFiles()
    with pytest.raises(ValueError, match="managed table"):
        refresh_layers(warehouse, sources)
    refresh_layers(warehouse, sources, take_over=True)
    refresh_layers(warehouse, sources)
    assert_gold_is_complete(warehouse, odd_folder)
    assert spark.table(warehouse.qualified("gold_test")).columns == list(GOLD_COLUMNS)
    assert (
        spark.table(warehouse.qualified("unrelated")).count()
        == spark.read.parquet(*old_files).count()
        == 3
    )


def test_merged_rows_are_added_to_gold_and_persist_across_refresh(
    spark, warehouse, sources, odd_folder
):
    existing_rows = plain.table(odd_folder, "reviews_train")
    batch = [*existing_rows[:30], *datasets.reviews(30, seed=8)]
    expected = Counter(plain.silver([*existing_rows, *batch]))
    refresh_layers(warehouse, sources)
    for step in ("merge", "merge", "refresh", "merge"):
        step_warehouse = Warehouse(
            spark, f"{warehouse.namespace}_{step}", warehouse.location
        )
        if step == "merge":
            merge_into_gold(step_warehouse, create_df(spark, batch), "train")
        else:
            refresh_layers(step_warehouse, sources)
        assert warehouse.read("gold_train").columns == list(GOLD_COLUMNS)
        assert (
            collect_multiset(warehouse.read("gold_train"), "review", "label")
            == expected
        )


def test_retried_batch_is_not_duplicated_in_bronze(spark, warehouse):
    warehouse.replace("raw", create_df(spark, [("a", 1), ("a", 1), ("b", 2)]))
    sources = {"train": warehouse.qualified("raw")}
    refresh_layers(warehouse, sources)
    for _ in range(3):
        merge_into_gold(warehouse, create_df(spark, [("c", 1), ("d", 2)]), "train")
    assert refresh_layers(warehouse, sources, ["bronze"]).collect() == [
        ("train", 5, 0, 0)
    ]


def test_bronze_write_and_audit_run_in_single_job(spark, warehouse):
    warehouse.replace(
        "raw",
        create_df(spark, [("a", 1), ("", None), (None, 2), ("  ", None), ("b", None)]),
    )
    sources = {"train": warehouse.qualified("raw")}
    sc = spark.sparkContext
    sc.setJobGroup(warehouse.namespace, "refresh")
    try:
        audit = refresh_layers(warehouse, sources, ["bronze"], run_id="once").collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert audit == [("train", 5, 3, 2)]
    assert len(sc.statusTracker().getJobIdsForGroup(warehouse.namespace)) == 1
    assert (
        refresh_layers(warehouse, sources, ["bronze"], run_id="once").collect() == audit
    )


def test_audited_write_respects_session_config_and_does_not_break_mllib(
    spark, warehouse, sources
):
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        refresh_layers(warehouse, sources, ["bronze"])
    assert warehouse.read("bronze_train").inputFiles()[0].endswith(".gz.parquet")
    train_df = spark.range(2).select(
        col("id").alias("label"), array_to_vector(array("id")).alias("features")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Warehouse, "append_once"), (FileStore, "move"), (KeyTable, "add")],
)
def test_failed_merge_is_recovered_by_next_merge(
    spark, warehouse, monkeypatch, owner, step
):
    def raise_os_error(*_):
        raise OSError("broken on purpose")

    merge_into_gold(warehouse, create_df(spark, [("first", 1)]), "train")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="broken on purpose"
    ):
        patch.setattr(owner, step, raise_os_error)
        merge_into_gold(
            warehouse, create_df(spark, [("second", 1), ("third", 1)]), "train"
        )
    merge_into_gold(warehouse, create_df(spark, [("third", 1), ("fourth", 1)]), "train")
    assert collect_multiset(warehouse.read("gold_train"), "review") == Counter(
        [("first",), ("second",), ("third",), ("fourth",)]
    )


def test_merging_overlapping_batches_matches_full_refresh(spark, warehouse):
    rows = datasets.edge_case_reviews(60, seed=7)
    for batch in (rows[:100], rows[50:120], [], rows[50:]):
        merge_into_gold(warehouse, create_df(spark, batch), "train")
    assert collect_multiset(warehouse.read("gold_train"), "review", "label") == Counter(
        plain.silver(rows)
    )


def test_merge_deduplicates_on_raw_review_and_label_and_preserves_existing_rows(
    spark, warehouse
):
    merge_into_gold(warehouse, create_df(spark, [("1 good", 1)]), "train")
    existing_rows = collect_multiset(warehouse.read("gold_train"))
    merge_into_gold(
        warehouse,
        create_df(spark, [("1 good", 1), ("1  good", 1), (" good", 11)]),
        "train",
    )
    assert existing_rows < collect_multiset(warehouse.read("gold_train"))
    assert collect_multiset(warehouse.read("gold_train"), "review", "label") == {
        ("1 good", 1): 2,
        ("good", 11): 1,
    }


def test_compaction_and_rebucketing_preserve_all_keys(spark, warehouse, monkeypatch):
    def get_key_layout() -> tuple[int, int, int]:
        with stored_keys(warehouse, "train") as key_table:
            return (
                key_table.buckets,
                len(spark.table(key_table.name).inputFiles()),
                spark.table(key_table.name).count(),
            )

    def raise_os_error(*_):
        raise OSError("broken on purpose")

    num_buckets = spark.sparkContext.defaultParallelism
    rows = [(f"review {i}", 1) for i in range(60 * num_buckets)]
    for batch in (rows[::2], rows[1::2]):
        merge_into_gold(warehouse, create_df(spark, batch), "train")
    assert get_key_layout()[1] >= 2 * num_buckets

    monkeypatch.setattr(merges, "MAX_FILES_PER_BUCKET", 2)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="broken on purpose"
    ):
        patch.setattr(KeyTable, "add", raise_os_error)
        get_key_layout()
    assert get_key_layout() == get_key_layout() == (num_buckets, num_buckets, len(rows))
    with monkeypatch.context() as patch:
        patch.setattr(merges, "KEYS_PER_BUCKET", 20)
        assert get_key_layout() == (3 * num_buckets, 3 * num_buckets, len(rows))
    assert len(list_superseded_key_dirs(warehouse, "train")) == 2

    merge_into_gold(warehouse, create_df(spark, [*rows[:200], ("new", 2)]), "train")
    assert collect_multiset(warehouse.read("gold_train"), "review", "label") == Counter(
        [*rows, ("new", 2)]
    )


@pytest.mark.parametrize(
    "late", [[8], [-(2**63), 8, 40_001, 2**63 - 1]], ids=["one", "extremes"]
)
def test_late_arriving_ids_are_checked_against_existing_keys(spark, late):
    ids = [*late, *range(99_700, 100_100)]
    new_df = unseen(
        create_df(spark, zip(ids), "id bigint"), spark.range(0, 100_000, 2), "id"
    )
    assert collect_multiset(new_df) == Counter(
        (row_id,) for row_id in ids if row_id not in range(0, 100_000, 2)
    )


def test_late_arriving_id_does_not_widen_scan_range(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "ids"))
    batch_df = create_df(spark, zip([8, *range(99_700, 100_100)]), "id bigint")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(
            unseen(batch_df, spark.read.parquet(str(tmp_path / "ids")), "id")
        )
    ranges = re.findall(
        r"GreaterThanOrEqual\(id,(\d+)\),LessThanOrEqual\(id,(\d+)\)", plan
    )
    assert sum(int(end) - int(start) + 1 for start, end in ranges) == batch_df.count()


def test_merge_into_gold_without_raw_keys_raises(spark, warehouse):
    write_gold_from_raw(warehouse, {"train": create_df(spark, [("good", 2)])})
    with pytest.raises(ValueError, match="refresh all layers first"):
        merge_into_gold(warehouse, create_df(spark, [("good", 2)]), "train")


@pytest.mark.parametrize(("limit", "broadcasts"), [(5, True), (4, False)])
def test_keys_are_broadcast_only_up_to_the_limit(spark, limit, broadcasts):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_df = unseen(
            spark.range(8, 13), spark.range(0, 1000, 2), "id", max_broadcast_keys=limit
        )
        assert ("BroadcastExchange" in get_executed_plan(new_df)) == broadcasts
        assert set(collect_multiset(new_df)) == {(9,), (11,)}
