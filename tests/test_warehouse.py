"""Tests for warehouse tables and shared storage."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import assert_true, col

from reviewmill.runtime import copy_to_new_session, session_settings
from reviewmill.sources import storage
from reviewmill.sources.warehouse import Warehouse
from tests.support.frames import collect_multiset, create_df


def reopen_with_empty_catalog(warehouse: Warehouse) -> Warehouse:
    """Open the same location under a new namespace to simulate a session with an empty catalog."""
    return Warehouse(
        warehouse.spark, f"{warehouse.namespace}_again", warehouse.location
    )


def test_replace_changes_rows_and_schema(spark, warehouse):
    warehouse.replace("reviews", spark.range(3))
    warehouse.replace("reviews", create_df(spark, [("good", 2)]))
    rows = spark.table(warehouse.qualified("reviews")).collect()
    assert [row.asDict() for row in rows] == [{"review": "good", "label": 2}]


def test_replace_accepts_query_on_target_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 1"))
    assert set(collect_multiset(warehouse.read("numbers"))) == {(2,), (3,)}


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    with pytest.raises(PySparkException, match="broken on purpose"):
        warehouse.replace(
            "numbers",
            spark.range(9).filter(
                assert_true(col("id") < 8, "broken on purpose").isNull()
            ),
        )
    assert warehouse.read("numbers").count() == 4
    assert reopen_with_empty_catalog(warehouse).read("numbers").count() == 4


def test_tables_are_recovered_from_storage_when_catalog_is_empty(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    warehouse.replace("numbers", spark.range(2), run_id="nightly")
    warehouse.append("numbers", spark.range(3))
    reopened = reopen_with_empty_catalog(warehouse)
    assert (reopened.read("numbers").count(), reopened.written_by("numbers")) == (
        5,
        "nightly",
    )
    with pytest.raises(LookupError):
        reopened.read("never_written")


def test_second_catalog_appends_to_latest_table_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    reopened = reopen_with_empty_catalog(warehouse)
    assert reopened.read("numbers").count() == 1
    warehouse.replace("numbers", spark.range(10))
    reopened.append("numbers", spark.range(5))
    assert reopened.read("numbers").count() == warehouse.read("numbers").count() == 15


def test_table_stays_in_catalog_during_replace_with_same_schema(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(
            lambda: [
                warehouse.replace("numbers", spark.range(size)) for size in range(6)
            ]
        )
        while not writer.done():
            assert spark.catalog.tableExists(warehouse.qualified("numbers"))
    assert (
        len(writer.result()) == 6
        and spark.table(warehouse.qualified("numbers")).count() == 5
    )


def test_append_rejects_mismatched_columns(spark, warehouse):
    warehouse.append("reviews", create_df(spark, [("good", 2)]))
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("reviews", create_df(spark, [("good",)], "review string"))


def test_append_matches_columns_by_name(spark, warehouse):
    warehouse.append("reviews", create_df(spark, [("good", 2)]))
    warehouse.append(
        "reviews", create_df(spark, [(1, "bad")], "label bigint, review string")
    )
    assert set(collect_multiset(warehouse.read("reviews"))) == {("good", 2), ("bad", 1)}


def test_append_does_not_commit_files_from_crashed_append(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    data_dir = Path(urlparse(warehouse.read("numbers").inputFiles()[0]).path).parent
    # Hadoop stages the output of a completed task here until the job commits.
    spark.range(1, 3).write.parquet(
        str(data_dir / "_temporary" / "0" / "task_202503030000_0001_m_000000")
    )
    warehouse.append("numbers", spark.range(1, 3))
    assert collect_multiset(warehouse.read("numbers")) == {(0,): 1, (1,): 1, (2,): 1}


def test_replace_does_not_overwrite_managed_table(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.qualified("numbers"))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.replace("numbers", spark.range(1))
    assert warehouse.read("numbers").count() == 3


def test_superseded_versions_are_listed_and_retained(spark, warehouse):
    for size in (1, 2, 3):
        warehouse.replace("numbers", spark.range(size))
    assert [
        spark.read.parquet(path).count() for path in warehouse.superseded("numbers")
    ] == [1, 2]


def test_supports_orc_and_paths_with_special_characters(spark, tmp_path):
    warehouse = Warehouse(
        spark, "awkward", str(tmp_path / "it's a folder"), file_format="orc"
    )
    warehouse.replace("numbers", spark.range(9))
    warehouse.replace("numbers", spark.range(2))
    warehouse.append("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 4
    assert list(tmp_path.rglob("*.orc"))


def test_rejects_sql_injection_and_path_traversal_in_table_names(warehouse):
    for name in ("a; DROP TABLE b", "../outside"):
        with pytest.raises(ValueError, match="letters, digits and underscores"):
            warehouse.read(name)


def test_scratch_table_uses_shared_folder_and_is_deleted_on_exit(spark):
    with storage.scratch_table(spark.range(5)) as scratch_df:
        data_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert scratch_df.count() == 5 and data_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not data_file.parent.parent.exists()


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    file_store = storage.FileStore(spark, str(tmp_path))
    with ThreadPoolExecutor(6) as pool:
        success_counts = [
            sum(pool.map(file_store.claim, [str(tmp_path / "claims" / str(i))] * 6))
            for i in range(30)
        ]
    assert success_counts == [1] * 30


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert storage.get_shared_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_stub_session("yarn"))


def test_session_settings_are_restored_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    preset_key = "spark.sql.shuffle.partitions"
    with session_settings(spark, {unset_key: "1", preset_key: "3"}):
        assert (spark.conf.get(unset_key), spark.conf.get(preset_key)) == ("1", "3")
    assert (spark.conf.get(unset_key, None), spark.conf.get(preset_key)) == (None, "8")


def test_concurrent_session_settings_are_isolated_and_restored(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    barrier = threading.Barrier(6)

    def read_overridden_setting(value: str) -> set[str]:
        barrier.wait()
        with session_settings(spark, {key: value}):
            return {spark.conf.get(key) for _ in range(20)}

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(read_overridden_setting, "112233")) == [
            {value} for value in "112233"
        ]
    assert spark.conf.get(key, None) is None


def test_view_stays_readable_during_schema_changes(spark):
    warehouse = Warehouse.fresh(spark, "views", as_views=True)
    stop_event = threading.Event()
    observed_shapes = set()
    source_dfs = [
        spark.range(3),
        spark.range(5).selectExpr("string(id) AS `a b`", "array(id) AS `c.d`"),
    ]
    warehouse.replace("table", source_dfs[0])
    reader_session = spark.newSession()
    view_name = warehouse.qualified("table")

    def poll_view() -> None:
        while not stop_event.is_set():
            df = reader_session.table(view_name)
            observed_shapes.add((len(df.columns), df.count()))

    def poll_catalog() -> None:
        catalog = reader_session._jsparkSession.sharedState().externalCatalog()
        while not stop_event.is_set():
            assert catalog.tableExists(warehouse.namespace, "table")

    with ThreadPoolExecutor() as pool:
        readers = [pool.submit(poll_view), pool.submit(poll_catalog)]
        try:
            for step in range(1, 12):
                warehouse.replace("table", source_dfs[step % 2])
        finally:
            stop_event.set()
    assert [future.result() for future in readers] == [None, None]
    assert observed_shapes == {(1, 3), (2, 5)}


def test_view_survives_failed_write_and_reflects_external_writes(spark, tmp_path):
    location = str(tmp_path / "with space")
    view_warehouse = Warehouse(spark, "viewed", location, as_views=True)
    view_warehouse.replace("numbers", spark.range(0))
    view_warehouse.append("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        view_warehouse.replace(
            "numbers",
            spark.range(9).select(
                assert_true(col("id") < 8).cast("string").alias("other")
            ),
        )
    assert spark.table("viewed.numbers").count() == 3

    Warehouse(spark, "viewed", location).replace(
        "numbers", spark.range(4).toDF("renamed")
    )
    assert spark.catalog.getTable("viewed.numbers").tableType == "VIEW"
    reopen_with_empty_catalog(view_warehouse).replace(
        "numbers", spark.range(5).toDF("elsewhere")
    )
    assert (
        view_warehouse.read("numbers").columns,
        view_warehouse.read("numbers").count(),
    ) == (["elsewhere"], 5)


def test_replace_converts_table_to_view_but_rejects_externally_defined_view(
    spark, warehouse
):
    warehouse.replace("ours", spark.range(1))
    spark.sql(f"CREATE VIEW {warehouse.qualified('theirs')} AS SELECT 1 AS one")
    view_warehouse = Warehouse(
        spark, warehouse.namespace, warehouse.location, as_views=True
    )
    view_warehouse.replace("ours", spark.range(2))
    assert spark.catalog.getTable(view_warehouse.qualified("ours")).tableType == "VIEW"
    with pytest.raises(ValueError, match="something else defined"):
        view_warehouse.replace("theirs", spark.range(2))
    assert spark.table(warehouse.qualified("theirs")).collect() == [(1,)]


def test_copy_to_new_session_handles_non_modifiable_settings(spark):
    settings = {
        "spark.checkpoint.dir": "/elsewhere",
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    source_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), settings
    )
    copied_df = copy_to_new_session(source_session.range(3))
    assert (
        copied_df.count(),
        copied_df.sparkSession.conf.get("spark.sql.session.timeZone"),
    ) == (3, "Pacific/Apia")
