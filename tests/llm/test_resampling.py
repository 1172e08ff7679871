from __future__ import annotations

import hashlib
import math
import random
import subprocess
import sys
import zlib
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, desc, when

from reviewmill.llm.ranking import add_global_row_number
from reviewmill.llm.resampling import (
    HeadVocabulary,
    sample_by_importance,
    fit_head_vocabulary,
    fit_importance,
    resample,
    add_importance_weights,
)
from reviewmill.runtime import session_settings
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.frames import collect_multiset

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hash_features(text: str | None, n_buckets: int) -> list[int]:
    words = tokenize_words(text, WORD_PATTERN)
    return [
        zlib.crc32(feature.encode()) % n_buckets
        for feature in [*words, *map(" ".join, zip(words, words[1:]))]
    ]


def gumbel_noise(doc_id: int) -> int:
    hash_value = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_resampling_scores(
    rows: list[tuple], target_rows: list[tuple], n_buckets: int
) -> dict[int, tuple]:
    """Return the feature count, weight, score and rank for each document ID."""
    source_counts, target_counts = (
        Counter(b for _, text in table for b in hash_features(text, n_buckets))
        for table in (rows, target_rows)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    metrics_by_id = {}
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_features(text, n_buckets)
        ]
        log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        metrics_by_id[doc_id] = (len(log_ratios), weight, weight + gumbel_noise(doc_id))
    ranked_ids = sorted(
        (i for i, text in rows if len(tokenize_words(text, WORD_PATTERN)) >= 20),
        key=lambda i: (-metrics_by_id[i][2], i),
    )
    ranks = {
        doc_id: rank
        for rank, doc_id in enumerate(ranked_ids[: len(ranked_ids) // 4], 1)
    }
    return {
        doc_id: (*metrics, ranks.get(doc_id))
        for doc_id, metrics in metrics_by_id.items()
    }


@pytest.mark.parametrize("head_size", [0, 40, 2**16])
def test_scores_match_reference_for_any_head_vocabulary_size(spark, head_size):
    rng = random.Random(1)
    rows = [
        (
            i,
            generate_text(rng, rng.randint(1, 80)).replace("w2 ", "W2,\n")
            + rng.choice(["", " É_é"]),
        )
        for i in range(150)
    ]
    rows += [
        (150, None),
        (151, ""),
        (152, "?!"),
        (-1, "x" * 100_000),
        (153, generate_text(rng, 250_000)),
    ]
    target_rows = [(i, generate_text(rng, 30)) for i in range(20)] + [(20, None)]
    corpus_df = documents(spark, rows)
    model = fit_importance(
        corpus_df,
        documents(spark, target_rows),
        fit_head_vocabulary(corpus_df, 997, head_size),
    )
    result = collect_by_id(
        sample_by_importance(add_importance_weights(corpus_df, model)),
        "n_features",
        "weight",
        "score",
        "rank",
    )
    assert result == reference_resampling_scores(rows, target_rows, 997)


def test_head_vocabulary_caches_and_reuses_frequent_feature_hashes(spark):
    rows = [(i, f"of the rare{i} {'long' * 20}") for i in range(30)]
    head = fit_head_vocabulary(documents(spark, rows))
    assert set(head.numbers) == {b"of", b"the"}
    assert head.pair_buckets[:-1].tolist() == hash_features("of the", 10_000)[2:]

    head.checksums[head.numbers[b"of"]], head.pair_buckets[0] = 1, 2
    _, unigram_buckets, bigram_buckets = head.hash([b"of the tail"])
    uncached_buckets = hash_features("of the tail", 10_000)
    assert [*unigram_buckets, *bigram_buckets] == [
        1,
        *uncached_buckets[1:3],
        2,
        uncached_buckets[4],
    ]


def test_head_vocabulary_unpickles_without_package_installed(tmp_path):
    loader_script = "import pickle, sys; sys.modules['reviewmill'] = None; pickle.load(sys.stdin.buffer).hash([b'a b'])"
    pickled_head = cloudpickle.dumps(HeadVocabulary.of([b"a"]))
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=pickled_head,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )


def test_breaks_ties_by_lowest_doc_id(spark):
    rows = [(i, 20, -gumbel_noise(i)) for i in range(40)]
    sampled_df = sample_by_importance(
        documents(spark, rows, "doc_id bigint, n_words bigint, weight bigint")
    )
    assert collect_by_id(sampled_df, "score", "rank") == {
        i: (0, i + 1 if i < 10 else None) for i in range(40)
    }


def test_resampling_prefers_documents_similar_to_target(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, 60).replace("w", "like" if i % 4 == 0 else "w"))
        for i in range(400)
    ]
    target_df = documents(
        spark, [(i, generate_text(rng, 400).replace("w", "like")) for i in range(100)]
    )
    selected = collect_by_id(
        resample(documents(spark, rows), target_df, percent=10), "rank", "text"
    )
    assert sorted(rank for rank, _ in selected.values()) == list(range(1, 41))
    assert all(text == rows[doc_id][1] for doc_id, (_, text) in selected.items())
    assert sum(doc_id % 4 == 0 for doc_id in selected) > 25


def test_handles_edge_case_rows(spark):
    text = "word " * 30
    corpus_df = with_conflicting_columns(
        documents(spark, [*[(1, text)] * 4, (None, text), (2, None)]),
        "weight",
        "_position",
    )
    sampled_df = sample_by_importance(
        add_importance_weights(
            corpus_df, fit_importance(corpus_df, documents(spark, []))
        ),
        percent=50,
    )
    assert collect_multiset(sampled_df, "doc_id", "n_features", "rank") == Counter(
        [(1, 59, 1), (1, 59, 2), *[(1, 59, None)] * 2, (None, 59, None), (2, 0, None)]
    )
    assert_input_columns_preserved(sampled_df, "_position")
    assert collect_multiset(
        resample(corpus_df, corpus_df, percent=50), "doc_id", "rank", "weight"
    ) == Counter([(1, 1, "mine")] * 4)


def test_handles_empty_input(spark):
    assert (
        resample(documents(spark, []), documents(spark, [(1, "a b")])).collect() == []
    )


def test_global_row_number_spans_range_partitions_and_splits_skewed_key(spark):
    skewed_df = spark.range(9000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(4000).alias("key")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = add_global_row_number(skewed_df, [desc("key")], "position")
    actual = sorted(result.select("position", "key").collect())
    assert actual == list(
        enumerate(sorted((row.key for row in skewed_df.collect()), reverse=True))
    )
    assert max(spark.read.parquet(path).count() for path in result.inputFiles()) < 2000
