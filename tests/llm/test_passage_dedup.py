from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from reviewmill.llm.passage_dedup import dedup_passages
from reviewmill.llm.queries import SCHEMAS, deduplicated_passages
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.frames import collect_multiset


def reference_passage_dedup(rows: list[tuple[int, str]], width: int) -> dict[int, str]:
    """Return each text by document ID, removing any full text, line or word window that occurred earlier."""
    seen, deduplicated = {}, {}
    for doc_id, text in sorted(rows):
        words, word_matches, removed_positions = (
            tokenize_words(text),
            list(re.finditer(r"\S+", text, re.ASCII)),
            set(),
        )
        line_breaks = [
            len(tokenize_words(text[: newline.start()]))
            for newline in re.finditer("\n", text)
        ]
        units = [
            ("line", *bounds)
            for bounds in [
                (0, len(words)),
                *zip([0, *line_breaks], [*line_breaks, len(words)]),
            ]
        ]
        units += [
            ("window", start, start + width) for start in range(len(words) - width + 1)
        ]
        for kind, start, end in (unit for unit in units if unit[1] < unit[2]):
            original_id, original_end = seen.setdefault(
                (kind, *words[start:end]), (doc_id, end)
            )
            if original_id != doc_id or start >= original_end:
                removed_positions.update(
                    range(word_matches[start].start(), word_matches[end - 1].end())
                )
        deduplicated[doc_id] = "".join(
            character
            for position, character in enumerate(text)
            if position not in removed_positions
        )
    return deduplicated


def generate_overlapping_texts(rng: random.Random, width: int) -> list[tuple[int, str]]:
    """Generate texts mixing new words, edited excerpts of earlier texts (about ``width`` words) and repeated phrases."""
    texts = [generate_text(rng, 4 * width)]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            excerpt = rng.choice(texts).split(" ")[rng.randint(0, width) :][
                : rng.randint(width // 2, 3 * width)
            ]
            phrase = generate_text(rng, rng.randint(1, width)).split()
            words += rng.choice(
                [
                    excerpt,
                    excerpt,
                    replace_random_words(rng, excerpt, 1),
                    phrase,
                    (phrase * 3 * width)[: 3 * width],
                ]
            )
        texts.append(
            rng.choice(
                [
                    " ".join(words),
                    " ".join(words).replace(" w2", "\nW2"),
                    rng.choice(texts),
                ]
            )
        )
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "settings", [{}, {"passage_words": 7}, {"passage_words": 1}], ids=str
)
def test_matches_reference_regardless_of_row_order(spark, settings):
    width = settings.get("passage_words", 50)
    rows = generate_overlapping_texts(random.Random(width), width)
    result = dedup_passages(documents(spark, rows), **settings)
    assert collect_by_id(result, "text") == reference_passage_dedup(rows, width)
    reordered_df = dedup_passages(documents(spark, rows[::-1]).coalesce(1), **settings)
    assert collect_by_id(reordered_df, "text", "removed_spans") == collect_by_id(
        result, "text", "removed_spans"
    )


def test_line_dedup_matches_seen_set_reference(spark):
    rng = random.Random(1)
    line_pool = [generate_text(rng, rng.randint(1, 8)) for _ in range(40)]
    formatters = [
        str,
        lambda line: line.replace("w", "W"),
        lambda line: f" {line}\r",
        lambda line: line.replace(" ", "\t "),
    ]
    rows = [
        (i, "\n".join(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(4)))
        for i in range(40)
    ]
    result = collect_by_id(
        dedup_passages(documents(spark, rows), min_words=3, passage_words=None),
        "text",
        "removed_spans",
    )

    seen = {}
    for doc_id, text in rows:
        expected_spans, expected_lines, offset = [], [], 0
        for line in text.split("\n"):
            words = tuple(tokenize_words(line))
            start = offset + len(line) - len(line.lstrip())
            is_duplicate = len(words) >= 3 and seen.setdefault(
                words, (doc_id, start)
            ) != (doc_id, start)
            expected_spans += (
                [(start, start + len(line.strip()), *seen[words])]
                if is_duplicate
                else []
            )
            expected_lines.append(
                line.replace(line.strip(), "") if is_duplicate else line
            )
            offset += len(line) + 1
        assert result[doc_id] == ("\n".join(expected_lines), expected_spans)


def test_detects_duplicate_passage_at_any_offset(spark):
    rng = random.Random(2)
    passages = [generate_text(rng, 50 + i % 3 * 20) for i in range(20)]
    rows = [
        (
            i,
            f"{generate_text(rng, rng.randint(0, 60))} {passages[i % 20]} {generate_text(rng, rng.randint(0, 60))}",
        )
        for i in range(60)
    ]
    rows += [
        (i, generate_text(rng, 200) + "\n" + " ".join(passages[0].split()[:31]))
        for i in range(60, 63)
    ]
    result = collect_by_id(
        dedup_passages(documents(spark, rows), min_words=32),
        "text",
        "removed_chars",
        "removed_spans",
    )

    for doc_id, text in rows:
        remaining_text, removed_chars, spans = result[doc_id]
        assert len(text) - len(remaining_text) == removed_chars
        assert bool(spans) == (20 <= doc_id < 60)
        for start, end, original_id, original_start in spans:
            assert original_id < doc_id and rows[original_id][1][
                original_start:
            ].startswith(text[start:end])
        if spans:
            assert len(tokenize_words(text)) - len(
                tokenize_words(remaining_text)
            ) >= len(tokenize_words(passages[doc_id % 20]))


def test_distinguishes_passages_from_short_lines(spark):
    words = [f"p{position}" for position in range(50)]
    texts = [
        ["home\n", *words],
        ["home\n", "own"],
        ["x", *words[:49], "y"],
        ["x", *words, "y"],
        ["home\n", *words],
    ]
    result = dedup_passages(documents(spark, list(enumerate(map(" ".join, texts)))))
    flags = collect_by_id(
        result.withColumn("cut", col("removed_chars") > 0), "cut", "has_passage"
    )
    assert [flags[doc_id] for doc_id in range(5)] == [
        (0, 0),
        (1, 0),
        (0, 0),
        (1, 1),
        (1, 1),
    ]


def test_removes_duplicate_passage_at_exact_word_boundaries(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for passage_index in range(10):
        passage = [
            f"p{passage_index}é{position}" for position in range(rng.randint(90, 130))
        ]
        # The first document has only the middle of the passage, so the third must match both ends against the second.
        for inserted, retained in (
            (passage[10:-10], passage[10:-10]),
            (passage, passage[:10] + passage[-10:]),
            (passage, []),
        ):
            prefix, suffix = (
                [f"{side}{len(rows)}x{i}" for i in range(rng.randint(0, 40))]
                for side in "ab"
            )
            expected[len(rows)] = prefix + retained + suffix
            rows.append((len(rows), " ".join(prefix + inserted + suffix)))
    result = collect_by_id(
        dedup_passages(documents(spark, rows)), "text", "removed_chars"
    )
    assert {doc_id: text.split() for doc_id, (text, _) in result.items()} == expected
    assert all(
        len(text) - len(result[doc_id][0]) == result[doc_id][1] for doc_id, text in rows
    )


def test_removes_duplicate_text_shorter_than_min_words(spark):
    rows = [(1, "a b\nc"), (2, "A b c"), (3, "a b\nc"), (4, "a b"), (5, " "), (6, " ")]
    assert collect_by_id(
        dedup_passages(documents(spark, rows), min_words=32), "text"
    ) == dict(rows) | {2: "", 3: ""}


def test_query_removes_duplicate_lines_of_any_length_but_keeps_inline_matches(
    spark, tmp_path
):
    texts = [
        "home\nfirst story\nread more",
        "home\nsecond story\nread more",
        "go home and read more",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    documents(spark, rows, SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_by_id(
        deduplicated_passages(spark, str(tmp_path)), "has_repeats", "text"
    )
    assert result == {
        0: (False, texts[0]),
        1: (True, "\nsecond story\n"),
        2: (False, texts[2]),
    }


def test_truncates_repeating_sentence_after_first_window(spark):
    sentence = [f"s{position}" for position in range(25)]
    assert (
        collect_by_id(
            dedup_passages(documents(spark, [(1, " ".join(sentence * 10))])), "text"
        )[1].split()
        == sentence * 2
    )


def test_deduplicates_paragraphs_by_rank(spark):
    rows = [
        (1, "a b\nc d\n\ne f g", 2),
        (2, "A b c\nd\n \ne f\ng h", 1),
        (3, "e f g", None),
    ]
    ranked_df = documents(spark, rows, "doc_id bigint, text string, trust int")
    result = dedup_passages(
        ranked_df, "paragraph", min_words=2, passage_words=None, rank=col("trust")
    )
    assert collect_by_id(result, "text") == {1: "\n\ne f g", 2: rows[1][1], 3: ""}


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"t{i}" for i in range(300_000))
    unchanged = [
        *[(1, long_text)] * 2,
        (2, None),
        (3, ""),
        (None, long_text),
        (4, "again " * 99),
        (4, "short"),
    ]
    corpus_df = documents(
        spark,
        [
            *unchanged,
            (6, "more " * 5000),
            *[(5, long_text.replace("t100 ", "t100\n"))] * 2,
        ],
    )
    result = dedup_passages(
        with_conflicting_columns(corpus_df, "removed_spans", "rank")
    )
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        documents(spark, [*unchanged, (6, "more " * 50 + " "), *[(5, "")] * 2])
    )
    assert_input_columns_preserved(result, "rank")


def test_handles_empty_input(spark):
    assert dedup_passages(documents(spark, [])).collect() == []
