"""Test how streaming jobs handle crashes, duplicates and late-arriving data."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reviewmill.plans.chain import get_raw_sources
from reviewmill.plans.layers import refresh_layers
from reviewmill.plans.uploads import load_uploads
from reviewmill.sources.inputs import SCHEMAS, InputTables
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming import ingest, monitors, scoring, sinks
from reviewmill.streaming.replay import replay_table, replay_uploads
from reviewmill.streaming.sinks import await_queries
from reviewmill.streaming.sources import read_parquet_stream, read_upload_stream
from tests.support.datasets import START, request_body
from tests.support.frames import collect_multiset, create_df

YEAR = timedelta(days=365)


@pytest.fixture(scope="module")
def model(spark, odd_folder):
    return InputTables(spark, odd_folder).model_in_service()


def simulate_crash_before_commit(warehouse: Warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the sinks have written the last batch."""
    for commits_dir in Path(urlparse(warehouse.folder("checkpoints")).path).glob(
        "*/commits"
    ):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class StreamHarness:
    """Test harness that runs one streaming job against a Parquet source folder."""

    def __init__(self, warehouse: Warehouse, folder: Path, table: str, job):
        self.warehouse = warehouse
        self.folder = str(folder)
        self.schema = SCHEMAS[table]
        self.job = job

    def deliver(self, rows) -> None:
        create_df(self.warehouse.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)
        self.run()

    def run(self) -> None:
        await_queries(
            self.job(
                self.warehouse,
                read_parquet_stream(self.warehouse.spark, self.folder, self.schema),
            )
        )

    def deliver_with_a_crash(self, first_batch, second_batch) -> None:
        self.deliver(first_batch)
        self.deliver(second_batch)
        simulate_crash_before_commit(self.warehouse)
        self.run()


GOOD = (1, 10, START, "good", 2)
BAD = (2, 10, START + YEAR, "good  lamp", 1)
LATE_REVIEW = (3, None, START, "good", 2)
ASKED = (1, START, request_body("good", "bad", None))
BROKEN = (2, START + YEAR, "not json")
LATE_REQUEST = (3, START + timedelta(minutes=59), request_body("good"))


def test_bronze_and_audit_tables_recover_from_crash(warehouse, tmp_path):
    StreamHarness(
        warehouse, tmp_path, "new_reviews", ingest.start_bronze_intake
    ).deliver_with_a_crash([GOOD, BAD], [GOOD, LATE_REVIEW])
    bronze_df = warehouse.read(ingest.BRONZE_TABLE)
    assert collect_multiset(bronze_df, "review_id") == {(1,): 2, (2,): 1, (3,): 1}
    assert len(collect_multiset(bronze_df, "_ingestion_ts")) == 2
    assert set(collect_multiset(warehouse.read(ingest.AUDIT_TABLE))) == {
        (START.date(), 3, 0, 0),
        ((START + YEAR).date(), 1, 0, 0),
    }


def test_gold_recovers_from_crash_and_deduplicates_by_text_and_label(
    warehouse, tmp_path
):
    StreamHarness(
        warehouse, tmp_path, "new_reviews", ingest.start_gold_intake
    ).deliver_with_a_crash([GOOD], [BAD, LATE_REVIEW])
    assert collect_multiset(
        warehouse.read(ingest.GOLD_TABLE), "review", "label"
    ) == Counter([("good", 2), ("good lamp", 1)])


def test_scoring_recovers_from_crash(warehouse, tmp_path, model):
    job = partial(scoring.start_review_scoring, model=model)
    StreamHarness(warehouse, tmp_path, "new_reviews", job).deliver_with_a_crash(
        [GOOD], [GOOD, LATE_REVIEW]
    )
    assert collect_multiset(
        warehouse.read(scoring.SCORES_TABLE), "review_id", "prediction"
    ) == {(1, 1.0): 2, (3, 1.0): 1}


def test_each_request_gets_exactly_one_response_despite_crash(
    warehouse, tmp_path, model
):
    job = partial(scoring.start_request_serving, model=model)
    harness = StreamHarness(warehouse, tmp_path, "scoring_requests", job)
    harness.deliver_with_a_crash([ASKED, BROKEN], [ASKED, BROKEN, LATE_REQUEST])
    assert collect_multiset(warehouse.read(scoring.RESPONSES_TABLE)) == Counter(
        [(1, '{"predictions":[1.0,0.0,null]}'), (2, None), (3, '{"predictions":[1.0]}')]
    )


def test_hourly_monitor_counts_late_request_exactly_once(
    spark, warehouse, tmp_path, model
):
    job = partial(monitors.start_hourly_monitor, model=model)
    harness = StreamHarness(warehouse, tmp_path, "scoring_requests", job)
    harness.deliver_with_a_crash([ASKED, BROKEN], [ASKED, *[LATE_REQUEST] * 500])
    assert [row[1:] for row in warehouse.read(monitors.HOURLY_TABLE).collect()] == [
        (4, 2, 1, 1)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_accuracy_monitor_includes_late_review(warehouse, tmp_path, model):
    job = partial(monitors.start_accuracy_monitor, model=model)
    harness = StreamHarness(warehouse, tmp_path, "new_reviews", job)
    harness.deliver([GOOD, BAD])
    harness.deliver([GOOD, BAD, LATE_REVIEW])
    windows = {
        row.window_start: row[1:]
        for row in warehouse.read(monitors.ACCURACY_TABLE).collect()
    }
    assert len(windows) == 14
    assert windows[(START - timedelta(days=6)).date()] == (2, 2, 1.0)
    assert windows[(START + YEAR).date()] == (1, 0, 0.0)


def test_uploads_are_ingested_once_and_propagate_to_gold(spark, warehouse, tmp_path):
    def write_upload(name: str, content: str, age: timedelta = timedelta()) -> None:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(content, newline="")
        mtime = path.stat().st_mtime - age.total_seconds()
        os.utime(path, (mtime, mtime))

    def ingest_pending_uploads() -> None:
        (query,) = ingest.start_upload_intake(
            warehouse, read_upload_stream(spark, str(tmp_path))
        )
        await_queries([query])

    write_upload("train/monday.csv", 'Review,Label\r\n"two\r\nlines",2\r\nbad,two\r\n')
    ingest_pending_uploads()
    write_upload(
        "train/old copy.csv", "Label,Review\n1,restored from a backup\n", age=YEAR
    )
    write_upload("test/wrong.csv", "text,stars\nfine,5\n")
    ingest_pending_uploads()
    simulate_crash_before_commit(warehouse)
    ingest_pending_uploads()
    raw_df = warehouse.read("raw_train")
    rejects_df = warehouse.read("upload_rejects")
    assert collect_multiset(raw_df, "review", "label") == Counter(
        [("two\r\nlines", 2), ("restored from a backup", 1)]
    )
    assert collect_multiset(rejects_df, "split_name", "reason") == Counter(
        [("train", "bad_label"), ("test", "bad_header")]
    )

    reopened_warehouse = Warehouse(
        spark, f"{warehouse.namespace}_again", warehouse.location
    )
    refresh_layers(reopened_warehouse, get_raw_sources(reopened_warehouse))
    assert set(collect_multiset(reopened_warehouse.read("gold_train"), "review")) == {
        ("two lines",),
        ("restored from a backup",),
    }


def test_stream_and_batch_handle_trailing_carriage_return_identically(spark, warehouse):
    contents = [
        "Review,Label\nfoo,1\r",
        "Label,Review\n1,foo\r",
        "Label,Review\r\n2,bar\r\n",
    ]
    uploads_df = create_df(
        spark,
        [(i, "train", START, text) for i, text in enumerate(contents)],
        SCHEMAS["review_uploads"],
    )
    batch_warehouse = Warehouse.fresh(spark, "batch")
    load_uploads(batch_warehouse, uploads_df)
    replay_uploads(warehouse, uploads_df, ingest.start_upload_intake, deliveries=1)
    for target in (batch_warehouse, warehouse):
        assert collect_multiset(target.read("raw_train"), "review", "label") == Counter(
            [("foo\r", 1), ("bar", 2)]
        )
        assert collect_multiset(target.read("upload_rejects"), "rejected") == Counter(
            [("foo,1\r",)]
        )


def test_replay_delivers_each_row_once_and_restarts_between_batches(spark, warehouse):
    batch_counts_at_start, batches = [], []

    def start_job(warehouse: Warehouse, df):
        batch_counts_at_start.append(len(batches))
        return [
            sinks.merge_batches(
                warehouse,
                "seen",
                df,
                lambda batch_df: batches.append(collect_multiset(batch_df)),
                sinks.AVAILABLE_NOW,
            )
        ]

    replay_table(warehouse, spark.range(0, 30, numPartitions=2), start_job)
    assert batch_counts_at_start == [0, 1, 2] and all(batches)
    assert sum(batches, Counter()) == collect_multiset(spark.range(30))


def test_streaming_aggregate_retains_bounded_number_of_versions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "KEPT_VERSIONS", 2)
    spark.range(0, 5, numPartitions=5).write.parquet(str(tmp_path / "numbers"))
    totals_df = (
        read_parquet_stream(
            spark, str(tmp_path / "numbers"), "id bigint", max_batch_bytes=1
        )
        .groupBy()
        .count()
    )
    query = sinks.publish_aggregates(
        warehouse, "totals", totals_df, sinks.AVAILABLE_NOW
    )
    await_queries([query])
    assert query.lastProgress.batchId == 4 and warehouse.read("totals").collect() == [
        (5,)
    ]
    # Two superseded versions remain: the empty table created before the first batch, and the previous version.
    assert [
        spark.read.parquet(path).collect() for path in warehouse.superseded("totals")
    ] == [[], [(4,)]]


def test_gold_stream_stores_hashes_in_state_without_scanning_target_table(
    spark, warehouse, tmp_path
):
    create_df(spark, [GOOD, BAD, LATE_REVIEW], SCHEMAS["new_reviews"]).write.parquet(
        str(tmp_path / "reviews")
    )
    (query,) = ingest.start_gold_intake(
        warehouse,
        read_parquet_stream(spark, str(tmp_path / "reviews"), SCHEMAS["new_reviews"]),
    )
    await_queries([query])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert query._jsq.explainInternal(False).count("FileScan") == 1


def test_stream_rejects_target_table_written_by_batch_job(spark, warehouse, tmp_path):
    warehouse.replace(ingest.BRONZE_TABLE, spark.range(1))
    with pytest.raises(ValueError, match="table of its own"):
        StreamHarness(
            warehouse, tmp_path, "new_reviews", ingest.start_bronze_intake
        ).run()
