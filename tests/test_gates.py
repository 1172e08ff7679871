"""Tests that bronze is replaced only by data that passes its quality audit. All reviews are synthetic."""

from __future__ import annotations

import pytest

from reviewmill.cli import main
from reviewmill.plans.chain import get_raw_sources
from reviewmill.plans.gates import AUDITS_TABLE, QualityLimits, refresh_bronze_gated
from reviewmill.sources.warehouse import Warehouse
from tests.support.frames import collect_multiset, create_df


@pytest.mark.parametrize(
    ("counts", "broken"),
    [
        ((180, 9, 9, 200), []),
        ((180, 10, 9, 0), ["max_null_label_percent"]),
        ((180, 9, 10, 0), ["max_empty_review_percent"]),
        ((179, 0, 0, 200), ["max_shrink_percent"]),
        ((0, 0, 0, 1), ["min_rows", "max_shrink_percent"]),
    ],
)
def test_thresholds_are_violated_only_past_boundary(counts, broken):
    assert QualityLimits().broken_by(*counts) == broken


@pytest.mark.parametrize("limit", [{"min_rows": -1}, {"max_shrink_percent": 101}])
def test_invalid_thresholds_raise(limit):
    with pytest.raises(ValueError, match="must"):
        QualityLimits(**limit)


def test_one_failing_split_blocks_publishing_both_for_all_readers(spark, warehouse):
    def run_gate(*threshold_args: str) -> None:
        main(
            [
                "gate",
                "--namespace",
                warehouse.namespace,
                "--location",
                warehouse.location,
                *threshold_args,
            ]
        )

    for table in ("raw_train", "raw_test"):
        warehouse.replace(table, create_df(spark, [("old", 1)]))
    assert refresh_bronze_gated(warehouse, get_raw_sources(warehouse)).published

    warehouse.replace("raw_train", create_df(spark, [("new", 2)]))
    warehouse.replace("raw_test", create_df(spark, [("new", 2), ("unlabelled", None)]))
    with pytest.raises(SystemExit, match="no layer was replaced"):
        run_gate()
    other_reader = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert (
        collect_multiset(warehouse.read("bronze_train"), "review")
        == collect_multiset(other_reader.read("bronze_test"), "review")
        == {("old",): 1}
    )
    assert not warehouse.exists("silver_train")
    unpublished = {
        row["_split"]: row
        for row in warehouse.read(AUDITS_TABLE).filter("NOT published").collect()
    }
    assert (unpublished["train"].broken_limits, unpublished["test"].broken_limits) == (
        [],
        ["max_null_label_percent"],
    )
    assert (
        unpublished["test"].rows_before,
        spark.read.parquet(unpublished["test"].folder).count(),
    ) == (1, 2)

    run_gate("--max-null-label-percent", "50")
    assert (
        collect_multiset(other_reader.read("bronze_train"), "review")
        == collect_multiset(warehouse.read("gold_test"), "review")
        == {("new",): 1}
    )
    assert unpublished["test"].folder in warehouse.superseded("bronze_test")


def test_publishing_stale_draft_raises(spark, warehouse):
    draft = warehouse.draft("reviews", create_df(spark, [("earlier", 1)]))
    assert not warehouse.exists("reviews")
    warehouse.replace("reviews", create_df(spark, [("later", 2)]))
    with pytest.raises(ValueError, match="replaced since"):
        warehouse.publish(draft)
    assert warehouse.read("reviews").collect() == [("later", 2)]
