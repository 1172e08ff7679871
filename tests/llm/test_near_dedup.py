from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from reviewmill.llm.components import connected_components
from reviewmill.llm.near_dedup import (
    TILE_DOCUMENTS,
    TILE_SHINGLES,
    LshBanding,
    _assign_tiles,
    drop_near_duplicates,
    find_near_duplicates,
)
from reviewmill.llm.staging import staging
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    replace_random_words,
    generate_words,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.frames import collect_multiset, create_df


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None) -> set[tuple]:
    words = tokenize_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(5)
    texts = [
        "one",
        "ONE ",
        "one two",
        "two one",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    for length in (30, 100, 300):
        original = mutated = generate_words(rng, length)
        texts += [
            " ".join(replace_random_words(rng, original, rng.randint(0, length // 25)))
            for _ in range(40)
        ]
        for _ in range(25):
            mutated = replace_random_words(rng, mutated, length // 50 + 1)
            texts.append(" ".join(mutated))
    passage = generate_text(rng, 100)
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 50))}" for _ in range(60)]
    rng.shuffle(texts)

    shingle_sets = list(map(shingles, texts))
    ids = list(range(len(shingle_sets)))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = reference_connected_components(ids, edges)
    assert 30 < len(set(expected.values())) < len(ids) - 100
    groups_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), tile_shingles=1000
    )
    result = collect_by_id(groups_df, "n_shingles", "component_id", "kept")
    assert result == {
        i: (len(shingle_sets[i]), expected[i], expected[i] == i) for i in ids
    }


def test_large_cohort_of_short_texts_splits_into_bounded_tiles_covering_all_pairs(
    spark,
):
    members_df = spark.range(3000).selectExpr(
        "id AS doc_id", "1L AS n_shingles", "id AS component", "0L AS cohort"
    )
    tiles_df = _assign_tiles(
        members_df,
        members_df.selectExpr("doc_id", "array(doc_id) AS shingles"),
        TILE_SHINGLES,
    )
    tile_sizes = (
        tiles_df.groupBy("row", "column")
        .pivot("probes", [True, False])
        .count()
        .select("true", "false")
        .collect()
    )
    assert max(map(max, tile_sizes)) < 1.2 * TILE_DOCUMENTS
    assert (
        sum(n_probes * n_candidates for n_probes, n_candidates in tile_sizes)
        == 2999 * 3000
    )


def test_half_key_collision_rate_matches_jaccard_prediction():
    banding, trials = LshBanding(), 1000
    hashes = np.random.default_rng(6).integers(
        2**64, size=(trials, 200), dtype=np.uint64
    )
    a, b = (
        banding.half_keys(subset.ravel(), np.arange(trials) * 175)
        for subset in (hashes[:, :175], hashes[:, 25:])
    )
    assert abs((a == b).mean() - 0.75**3) < 0.015
    assert (a == b).sum(axis=1).min() >= 2
    assert banding.miss_probability(0.75) < 0.00004


def test_connected_components_handles_long_chain_and_large_star(spark):
    nodes = random.Random(7).sample(range(1000), 400)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((max(nodes[100:]), node) for node in nodes[100:]),
    ]
    with staging(spark) as store:
        actual = dict(
            connected_components(
                create_df(spark, edges * 2, "x bigint, y bigint"), store
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"t{i}" for i in range(250_000))
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        *[(5, "a b")] * 2,
        (None, "a b"),
        (6, "A  b"),
    ]
    rows += [(7, long_text), (8, long_text + " end")]
    corpus_df = with_conflicting_columns(
        documents(spark, rows), "kept", "component", "_number"
    )
    result = find_near_duplicates(corpus_df)
    assert collect_multiset(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == Counter(
        [
            *((doc_id, 0, doc_id, True) for doc_id in range(1, 5)),
            *[(5, 1, 5, True)] * 2,
            (None, 1, None, True),
            (6, 1, 5, False),
            (7, 249_996, 7, True),
            (8, 249_997, 7, False),
        ]
    )
    assert_input_columns_preserved(result, "component")

    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [1, 2, 3, 4, 5, None, 7]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
