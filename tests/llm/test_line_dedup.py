from __future__ import annotations

import random
from functools import reduce
from operator import xor

import pytest

from reviewmill.llm import line_dedup, staging
from reviewmill.llm.line_dedup import dedup_lines
from reviewmill.runtime import session_settings
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.frames import collect_multiset

BUCKETS = 2**10


def is_jaccard_similar(a: set, b: set, threshold_percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_percent * len(a | b)


def generate_near_duplicate_lines(rng: random.Random) -> list[tuple[int, str]]:
    """Generate documents from lines of 1 to 600 words, with variants above and below any similarity threshold."""
    lines = ["", " \t"]
    for length in [1, 2, 4, 5, 9, 10, 20, 40, 70, 130, 300, 600] * 2:
        words = generate_words(rng, length)
        for _ in range(12):
            variant = replace_random_words(rng, words, rng.randint(0, length // 6 + 1))[
                : rng.randint(length * 4 // 5, length)
            ]
            lines.append(
                rng.choice([" ", "  ", "\t"]).join(variant)
                + rng.choice(["", "\r", " W1"])
            )
            words = variant if variant and rng.random() < 0.2 else words
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]


@pytest.mark.parametrize("percent", [80, 55])
def test_removed_lines_match_all_pairs_comparison(spark, percent):
    rows = generate_near_duplicate_lines(random.Random(percent))
    token_sets = {
        (doc_id, n): set(tokenize_words(line))
        for doc_id, text in rows
        for n, line in enumerate(text.split("\n"))
    }
    duplicates = {
        a
        for a in token_sets
        if any(
            b < a and is_jaccard_similar(token_sets[a], token_sets[b], percent)
            for b in token_sets
        )
    }
    assert 50 < len(duplicates) < len(token_sets) - 30

    result = collect_by_id(
        dedup_lines(documents(spark, rows), percent, BUCKETS), "text", "removed_lines"
    )
    for doc_id, text in rows:
        expected_lines = [
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in duplicates
        ]
        assert result[doc_id][0] == "\n".join(expected_lines)
        assert [(doc_id, entry.line) for entry in result[doc_id][1]] == sorted(
            a for a in duplicates if a[0] == doc_id
        )
        for line, *match in result[doc_id][1]:
            assert tuple(match) < (doc_id, line) and is_jaccard_similar(
                token_sets[doc_id, line], token_sets[tuple(match)], percent
            )


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"t{i}" for i in range(30_000))
    rows = [
        (1, "a b c d\n\nD c B a\nalone"),
        *[(2, "a b c d e\nsecond")] * 2,
        (3, None),
        (4, ""),
        (None, "a b c d"),
        (5, "x y z\nalone"),
        (5, "p q r\nother"),
        (6, long_line),
        (7, long_line + " more" + "\nalone" * 20_000),
    ]
    result = dedup_lines(
        with_conflicting_columns(documents(spark, rows), "removed_lines"),
        rarity_buckets=BUCKETS,
    )
    expected = [
        (1, "a b c d\n\nalone"),
        *[(2, "second")] * 2,
        *rows[3:6],
        (5, "x y z"),
        *rows[7:9],
        (7, ""),
    ]
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        documents(spark, expected)
    )
    assert_input_columns_preserved(result, "line", "place")


def test_tokenizes_on_ascii_whitespace_only(spark):
    rows = [
        (1, "a b c d e"),
        (2, " A\tb\vc\fd\re "),
        (3, "a\u00a0b\u2003c\x1fd\x85e"),
        (4, "\v\f\n\v\f"),
    ]
    result = dedup_lines(documents(spark, rows))
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        documents(spark, [rows[0], (2, ""), *rows[2:]])
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, []), rarity_buckets=BUCKETS).collect() == []


def test_parity_bitmap_includes_keys_within_and_beyond_codegen_limit(spark):
    rng = random.Random(0)
    key_lists = [
        [rng.getrandbits(63) for _ in range(size)] for size in (0, 1, 63, 64, 65, 200)
    ]
    df = spark.createDataFrame([(keys,) for keys in key_lists], "keys array<bigint>")
    bitmap_col = line_dedup._parity_bitmap(lambda key: f"shiftright({key}, 6) & 1")
    actual = [bits % 2**64 for (bits,) in df.select(bitmap_col).collect()]
    assert actual == [
        reduce(xor, ((key >> 6 & 1) << (key & 63) for key in keys), 0)
        for keys in key_lists
    ]


def test_staged_tables_avoid_substring_ranking_and_token_arrays(spark, monkeypatch):
    plans = []
    column_types = set()
    original_scratch_table = staging.scratch_table

    def record_and_stage(df, *options):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        column_types.update(dtype for _, dtype in df.dtypes)
        return original_scratch_table(df, *options)

    monkeypatch.setattr(staging, "scratch_table", record_and_stage)
    result = dedup_lines(
        documents(spark, [(1, "a b c d e"), (2, "a  b c d e f")]),
        rarity_buckets=BUCKETS,
    )
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        documents(spark, [(1, "a b c d e"), (2, "")])
    )
    assert plans and not any("substring(" in plan for plan in plans)
    assert "array<string>" not in column_types


@pytest.fixture
def stored(monkeypatch) -> list:
    """Capture the intermediate DataFrames written to scratch tables."""
    staged_dfs = []
    original_scratch_table = staging.scratch_table

    def record_and_stage(df, *options):
        staged_dfs.append(df)
        return original_scratch_table(df, *options)

    monkeypatch.setattr(staging, "scratch_table", record_and_stage)
    return staged_dfs


def test_rarity_table_is_not_inlined_in_query_plans(spark, stored):
    result = dedup_lines(documents(spark, [(1, "a b c d e"), (2, "a b c d e f")]))
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        documents(spark, [(1, "a b c d e"), (2, "")])
    )
    max_plan_length = max(
        len(df._jdf.queryExecution().optimizedPlan().toString()) for df in stored
    )
    assert max_plan_length < line_dedup.RARITY_BUCKETS // 10


def test_stages_candidates_once_and_preserves_session_config(spark, stored):
    original_conf = spark.conf.getAll
    result = dedup_lines(
        documents(spark, [(1, "a a b c d e"), (2, " a b c d e f f")]),
        rarity_buckets=BUCKETS,
    )
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        documents(spark, [(1, "a a b c d e"), (2, "")])
    )
    assert sum("following" in df.columns for df in stored) == 1
    assert spark.conf.getAll == original_conf


def test_prefix_join_codegen_has_no_overflow_checks(spark, monkeypatch, capsys):
    original_scratch_table = staging.scratch_table

    def explain_and_stage(df, *options):
        if "following" in df.columns:
            df.explain("codegen")
        return original_scratch_table(df, *options)

    monkeypatch.setattr(staging, "scratch_table", explain_and_stage)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = dedup_lines(
            documents(spark, [(1, "a b c d e"), (2, "a b c d e f")]),
            rarity_buckets=BUCKETS,
        )
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        documents(spark, [(1, "a b c d e"), (2, "")])
    )
    filter_subtrees = [
        code
        for code in capsys.readouterr().out.split("== Subtree")
        if "bitCount" in code
    ]
    assert filter_subtrees and not any(
        "multiplyExact" in code for code in filter_subtrees
    )
