from __future__ import annotations

import random
from collections import Counter

import pytest

from reviewmill.llm import decontamination
from reviewmill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.frames import collect_multiset, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination_hits(
    text: str | None, items: list[tuple]
) -> tuple[list[str], set[int], list[int]]:
    """Return the text's words, the positions covered by benchmark n-grams, and the matching item IDs."""
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        ngram_size = min(13, len(item_words))
        ngrams = (
            {
                tuple(item_words[i : i + ngram_size])
                for i in range(len(item_words) - ngram_size + 1)
            }
            if ngram_size
            else set()
        )
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return words, hit_positions, sorted(matched_ids)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "block_bytes": 1500}])
def test_hits_match_brute_force_scan(spark, sizes):
    rng = random.Random(8)
    items = [
        (i, generate_text(rng, rng.choice([3, 12, 13, 14, 40]))) for i in range(16)
    ]
    items += [(100, items[4][1]), (101, "again " * 20), (102, None), (103, "?!")]
    rows = [
        (0, "again " * 300),
        (1, " ".join(items[0][1].split()[:2])),
        (2, " ".join(items[0][1].split()[2:])),
    ]
    for doc_id in range(3, 80):
        words = generate_words(rng, rng.choice([0, 20, 400]))
        for _, item_text in rng.sample(items[:16], rng.randint(0, 3)):
            offset = rng.randint(0, len(words))
            words[offset:offset] = item_text.replace("w", rng.choice("wW")).split()[
                rng.choice([0, 0, 1]) :
            ]
        rows.append((doc_id, rng.choice([" ", ", ", "_\n"]).join(words)))

    contamination_df = find_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA), **sizes
    )
    result = collect_by_id(
        contamination_df.withColumn("rest", remove_contaminated_spans()),
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
        "spans",
        "rest",
    )
    for doc_id, text in rows:
        words, hit_positions, item_ids = reference_contamination_hits(text, items)
        *stats, spans, cleaned_text = result[doc_id]
        assert stats == [
            len(words),
            len(hit_positions),
            item_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ]
        assert [
            position
            for span in spans
            for position in range(span.first_word, span.end_word)
        ] == sorted(hit_positions)
        assert all(
            tokenize_words(text[s.start : s.end], WORD_PATTERN)
            == words[s.first_word : s.end_word]
            for s in spans
        )
        assert tokenize_words(cleaned_text, WORD_PATTERN) == [
            word for position, word in enumerate(words) if position not in hit_positions
        ]


def test_multiple_blocks_build_one_index_per_shard_without_staging_texts(
    spark, monkeypatch
):
    build_count = spark.sparkContext.accumulator(0)
    build_index = decontamination.FmIndex
    monkeypatch.setattr(
        decontamination,
        "FmIndex",
        lambda symbols: build_count.add(1) or build_index(symbols),
    )
    items = [(item_id, f"item number {item_id}") for item_id in range(30)]
    result = find_contamination(
        documents(spark, items),
        create_df(spark, items, BENCHMARK_SCHEMA),
        block_bytes=200,
    )
    assert collect_by_id(result, "item_ids") == {
        item_id: [item_id] for item_id in range(30)
    }
    assert build_count.value == 3 and result.inputFiles() == []


def test_handles_edge_case_rows(spark):
    benchmark = create_df(
        spark, [*[(1, "Open sesame")] * 2, (None, "hush")], BENCHMARK_SCHEMA
    )
    rows = [
        (1, None),
        (2, ""),
        *[(3, "open, SESAME!")] * 2,
        (None, "hush" + " x" * 19),
        (4, "hush" + " x" * 20),
    ]
    rows.append((5, "x " * 700_000 + "open sesame"))
    corpus = with_conflicting_columns(documents(spark, rows), "spans", "_row")
    result = find_contamination(corpus, benchmark)
    assert collect_multiset(
        result.selectExpr(
            "doc_id", "n_words", "n_hit", "size(item_ids) AS n_items", "contaminated"
        )
    ) == Counter(
        [
            (1, 0, 0, 0, False),
            (2, 0, 0, 0, False),
            *[(3, 2, 2, 1, True)] * 2,
            (None, 20, 1, 0, True),
            (4, 21, 1, 0, False),
            (5, 700_002, 2, 1, False),
        ]
    )
    assert_input_columns_preserved(result)

    filtered_df = drop_contaminated(corpus, benchmark)
    assert filtered_df.columns == corpus.columns
    assert set(collect_by_id(filtered_df, "spans").items()) == {
        (doc_id, "mine") for doc_id in (1, 2, 4, 5)
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_by_id(result, "n_words", "n_hit", "item_ids", "contaminated") == {
        1: (2, 0, [], False)
    }
