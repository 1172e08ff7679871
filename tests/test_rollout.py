"""Test model rollouts in streaming jobs. Each margin equals the intercept, identifying the version that scored the row."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from reviewmill.cli import main
from reviewmill.plans.chain import get_model_registry
from reviewmill.sources.inputs import SCHEMAS
from reviewmill.sources.registry import ModelRegistry
from reviewmill.sources.storage import FileStore, join
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming import rollout
from reviewmill.streaming.sinks import get_checkpoint_folder
from reviewmill.streaming.sources import read_parquet_stream
from tests.support.datasets import START, request_body
from tests.support.frames import collect_multiset, create_df
from tests.test_registry import PARAMS, model
from tests.test_streaming import StreamHarness, simulate_crash_before_commit


@pytest.fixture
def registry(warehouse):
    return get_model_registry(warehouse)


@pytest.fixture
def feed(warehouse, registry, tmp_path):
    return StreamHarness(
        warehouse,
        tmp_path,
        "new_reviews",
        partial(rollout.start_versioned_scoring, registry=registry),
    )


def register(registry: ModelRegistry, intercept: float) -> None:
    registry.register(
        model(intercept),
        PARAMS,
        "run",
        create_df(registry.spark, [], "review string, label_idx int"),
    )


def reviews(*review_ids: int) -> list[tuple]:
    return [(review_id, None, START, "the", None) for review_id in review_ids]


def scores(warehouse: Warehouse) -> Counter:
    return collect_multiset(
        warehouse.read(rollout.SCORES_TABLE), "review_id", "model_version", "margin"
    )


def test_running_query_switches_to_new_version_and_loads_each_once(
    spark, warehouse, registry, tmp_path, monkeypatch
):
    loaded_versions, original_load = [], registry.load
    monkeypatch.setattr(
        registry,
        "load",
        lambda number: loaded_versions.append(number) or original_load(number),
    )
    monkeypatch.setattr(rollout, "KEPT_NOTES", 2)
    stream_df = read_parquet_stream(spark, str(tmp_path), SCHEMAS["new_reviews"])
    (query,) = rollout.start_versioned_scoring(
        warehouse, stream_df, registry, {"processingTime": "100 milliseconds"}
    )
    try:
        for review_id, intercept in enumerate([-1.0, None, 2.0]):
            if intercept:
                register(get_model_registry(warehouse), intercept)
            create_df(spark, reviews(review_id), SCHEMAS["new_reviews"]).write.mode(
                "append"
            ).parquet(str(tmp_path))
            query.processAllAvailable()
    finally:
        query.stop()
    assert scores(warehouse) == Counter([(0, 1, -1.0), (1, 1, -1.0), (2, 2, 2.0)])
    assert loaded_versions == [1, 2]
    version_log_path = join(
        get_checkpoint_folder(warehouse, rollout.SCORES_TABLE), "model_versions"
    )
    assert warehouse.files.names_in(version_log_path) == ["1", "2"]


@pytest.mark.parametrize(
    "broken", [(Warehouse, "write_folder"), (FileStore, "move"), None], ids=str
)
def test_replayed_batch_reuses_model_version_regardless_of_crash_point(
    warehouse, registry, feed, monkeypatch, broken
):
    def raise_os_error(*_):
        raise OSError("broken on purpose")

    register(registry, -1.0)
    feed.deliver(reviews(1))
    if broken:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="broken on purpose"
        ):
            patch.setattr(*broken, raise_os_error)
            feed.deliver(reviews(2, 2))
    else:
        feed.deliver(reviews(2, 2))
        simulate_crash_before_commit(warehouse)
    register(registry, 2.0)
    feed.deliver(reviews(3))
    assert scores(warehouse) == Counter(
        [(1, 1, -1.0), (2, 1, -1.0), (2, 1, -1.0), (3, 2, 2.0)]
    )


def test_rows_received_before_first_registration_are_not_lost(
    warehouse, registry, feed
):
    with pytest.raises(StreamingQueryException, match="no model version"):
        feed.deliver(reviews(1))
    register(registry, -1.0)
    feed.run()
    assert scores(warehouse) == Counter([(1, 1, -1.0)])


def test_duplicate_request_after_rollout_keeps_original_response(
    warehouse, registry, tmp_path
):
    harness = StreamHarness(
        warehouse,
        tmp_path,
        "scoring_requests",
        partial(rollout.start_versioned_serving, registry=registry),
    )
    first = (1, START, request_body("the"))
    second = (2, START, request_body("the"))
    invalid = (3, START, "{")
    register(registry, -1.0)
    harness.deliver([first])
    register(registry, 2.0)
    harness.deliver_with_a_crash([first, second], [second, invalid])
    assert collect_multiset(warehouse.read(rollout.RESPONSES_TABLE)) == Counter(
        [(1, 1, '{"predictions":[0.0]}'), (2, 2, '{"predictions":[1.0]}'), (3, 2, None)]
    )


def test_promotion_preserves_version_number_and_rejects_older_versions(
    warehouse, registry
):
    staging = get_model_registry(warehouse, "staging")
    for intercept in (1.0, 2.0):
        register(staging, intercept)
    registry.promote(staging, 2)
    assert (registry.number_in_service(), registry.load().model.intercept) == (2, 2.0)
    with pytest.raises(ValueError, match="or a higher one"):
        registry.promote(staging, 1)


def test_withdrawn_version_is_deactivated_but_keeps_its_number(warehouse, registry):
    for intercept in (1.0, 2.0):
        register(registry, intercept)
    warehouse_args = [
        "--namespace",
        warehouse.namespace,
        "--location",
        warehouse.location,
    ]
    for _ in range(2):
        main(["withdraw", "2", *warehouse_args])
    assert (
        registry.withdrawn(),
        registry.load().number,
        registry.load(2).model.intercept,
    ) == ([2], 1, 2.0)
    assert registry.copy_to(warehouse.folder("copy")).number_in_service() == 1
    with pytest.raises(ValueError, match="none in service"):
        registry.withdraw(1)
    with pytest.raises(LookupError, match="no model version 3"):
        registry.withdraw(3)

    register(registry, 3.0)
    assert registry.number_in_service() == 3
    main(["withdraw", "2", "--undo", *warehouse_args])
    registry.withdraw(3)
    assert (registry.withdrawn(), registry.number_in_service()) == ([3], 2)


def test_rollback_applies_to_next_batch_and_rescoring_corrects_earlier_rows(
    spark, warehouse, registry, feed
):
    for intercept in (-1.0, 2.0):
        register(registry, intercept)
    feed.deliver(reviews(1, 1, 2))
    simulate_crash_before_commit(warehouse)
    registry.withdraw(2)
    feed.deliver(reviews(1, 3))
    original_scores = Counter(
        [(1, 2, 2.0), (1, 2, 2.0), (2, 2, 2.0), (1, 1, -1.0), (3, 1, -1.0)]
    )
    assert scores(warehouse) == original_scores

    corrected_df = rollout.rescore_after_rollback(
        warehouse, create_df(spark, reviews(1, 1, 3), SCHEMAS["new_reviews"]), registry
    )
    assert collect_multiset(
        corrected_df, "review_id", "first_scored_by", "model_version", "margin"
    ) == Counter(
        [
            (1, 2, 1, -1.0),
            (1, 2, 1, -1.0),
            (2, 2, 2, 2.0),
            (1, 1, 1, -1.0),
            (3, 1, 1, -1.0),
        ]
    )
    assert collect_multiset(warehouse.read(rollout.CORRECTIONS_TABLE), "review_id") == {
        (1,): 1
    }
    assert scores(warehouse) == original_scores
