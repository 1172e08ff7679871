from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from reviewmill.llm.mixing import (
    assign_cyclic_weights,
    explode_copies,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.frames import collect_multiset, create_df, get_executed_plan

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    targets, uncapped = {source: 0.0 for source in sizes}, {
        source for source in sizes if weights[source]
    }
    while uncapped:
        unit_share = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if unit_share * weights[source] > max_repeats * sizes[source]
        }
        targets |= {
            source: min(unit_share * weights[source], max_repeats * sizes[source])
            for source in over_cap or uncapped
        }
        uncapped = uncapped - over_cap if over_cap else set()
    return targets


@pytest.mark.parametrize("ratio", [0.3, 1.5, 2.5])
def test_targets_match_iterative_reallocation(spark, ratio):
    rng = random.Random(3)
    sizes = {f"s{i}": rng.choice([0, 10, 100, 1000, 5000]) for i in range(30)}
    weights = {source: rng.choice([0.0, 1.0, 2.0, 3.0]) for source in sizes}
    sources_df = create_df(
        spark,
        [(s, sizes[s], weights[s]) for s in sizes],
        "source string, source_size bigint, weight double",
    )
    targets = dict(
        compute_source_targets(sources_df, ratio, 2)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        reference_budget_allocation(sizes, weights, ratio * sum(sizes.values()), 2)
    )


def test_weights_and_targets_for_many_sources_avoid_single_partition(spark):
    rng = random.Random(6)
    sizes = {f"site{i:05}": int(rng.paretovariate(1) * 10) for i in range(20_000)}
    sources_df = create_df(spark, sizes.items(), "source string, source_size bigint")
    targets_df = compute_source_targets(
        sources_df.join(assign_cyclic_weights(sources_df, (3, 1, 2)), "source"), 1.5, 2
    )
    assert "SinglePartition" not in get_executed_plan(targets_df)
    weights = {source: (3, 1, 2)[position % 3] for position, source in enumerate(sizes)}
    expected = reference_budget_allocation(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    corpus = documents(
        spark,
        [(1, "", source) for source in ["b", None, "😀", "B", "\uffff", "b"]],
        SCHEMA,
    )
    weights = dict(assign_cyclic_weights(corpus, (3, 1, 2)).collect())
    assert weights == {"B": 3, "b": 1, "\uffff": 2, "😀": 3, None: 1}


def test_copy_counts_match_running_sum_per_source(spark):
    rng = random.Random(5)
    rows = [
        (i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "b", "c", None]))
        for i in range(600)
    ]
    corpus = documents(spark, rows, SCHEMA)
    mix_df = plan_mix(
        corpus,
        assign_cyclic_weights(corpus, (3, 1, 2)),
        budget_ratio=1.1,
        seed=9,
        stripes=4,
    )
    hashed_rows = mix_df.selectExpr(
        "*", "xxhash64(doc_id, text, 9) AS luck", "xxhash64(source, 9) AS start"
    ).collect()

    running_sums = {
        row.source: (row.start % 2**64 >> 32) / 2**32 for row in hashed_rows
    }
    for row in sorted(
        hashed_rows,
        key=lambda row: (
            int(8 * math.log(row.size + 1, 2)),
            row.luck % 4,
            row.size,
            row.luck,
        ),
    ):
        previous_sum, running_sums[row.source] = (
            running_sums[row.source],
            running_sums[row.source] + row.target / row.source_size,
        )
        assert row.copies == math.floor(running_sums[row.source]) - math.floor(
            previous_sum
        )
    assert {row.copies for row in hashed_rows} == {0, 1, 2}


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(4)
    sources = ["hot"] * 5 + ["a", "b", "c", None]
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for i in range(4000)
    ]
    corpus = documents(spark, rows, SCHEMA)
    mix_df = plan_mix(corpus, assign_cyclic_weights(corpus, (3, 1, 2)), stripes=4)

    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(0.75 * sum(len(r[1]) for r in rows))
    for source_rows in rows_by_source.values():
        size = source_rows[0].source_size
        target = source_rows[0].target
        assert size == sum(len(row.text.split()) for row in source_rows)
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(target / size), math.ceil(target / size)}
            <= {0, 1, 2}
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / size
            )
            < 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )

    repartitioned_mix_df = plan_mix(
        corpus.repartition(7), assign_cyclic_weights(corpus, (3, 1, 2)), stripes=4
    )
    assert collect_multiset(repartitioned_mix_df) == collect_multiset(mix_df)
    expected = Counter(
        (row.doc_id, n + 1)
        for source_rows in rows_by_source.values()
        for row in source_rows
        for n in range(row.copies)
    )
    assert collect_multiset(explode_copies(mix_df), "doc_id", "copy") == expected


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a\x0bb\xa0c ", "even")] * 4,
        (None, "w " * 200_000, None),
        (2, None, "wordless"),
        (3, "", "wordless"),
        (4, "a b", "unweighted"),
    ]
    weights_df = create_df(
        spark,
        [("even", 1.0), (None, 1.0), ("wordless", 1.0), ("unweighted", None)],
        WEIGHTS_SCHEMA,
    )
    corpus = with_conflicting_columns(
        documents(spark, rows, SCHEMA), "size", "copies", "_cell", "cell", "weight"
    )
    mix_df = plan_mix(corpus, weights_df, budget_ratio=3)
    assert collect_multiset(mix_df, "doc_id", "size", "target", "taken") == Counter(
        [
            *[(1, 2, 16.0, 4)] * 4,
            (None, 200_000, 400_000.0, 400_000),
            (2, 0, 0.0, 0),
            (3, 0, 0.0, 0),
            (4, 2, 0.0, 0),
        ]
    )
    assert_input_columns_preserved(explode_copies(mix_df), "_cell", "cell", "weight")


def test_handles_empty_input(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert (
        explode_copies(
            plan_mix(empty_df, assign_cyclic_weights(empty_df, (1,)))
        ).collect()
        == []
    )
