from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reviewmill.llm.infilling import Sentinels, fill_in_middle, restore_original_text
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import collect_multiset, get_executed_plan

ADDED_COLUMNS = ("n_tokens", "form", "prefix_chars", "middle_chars", "output")

# Synthetic fragments covering unusual whitespace, multi-byte characters and partial sentinels.
TEXT_FRAGMENTS = [
    "a",
    "bc",
    " ",
    "  ",
    "\n",
    "\t\r",
    "\v\f",
    "\u00a0",
    "\x1f",
    "é",
    "😀",
    "<",
    "<S",
    "M>",
    "\x00",
]


def reference_infill(doc_id: int, text: str | None, fim_percent: int = 50) -> tuple:
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return len(tokens), "plain", None, None, text
    start, end = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    if draws[3] % 100 < 80:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_splits_match_reference_and_round_trip(spark):
    rng = random.Random(1)
    rows = [
        (i - 50, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))))
        for i in range(1500)
    ]
    rows += [
        (2000 + i, f"holds a {sentinel} mark")
        for i, sentinel in enumerate(["<P>", "<S>", "<M>"] * 5)
    ]
    result = fill_in_middle(documents(spark, rows)).withColumn(
        "restored", restore_original_text(col("output"), col("form"))
    )
    expected = {
        doc_id: (*reference_infill(doc_id, text), text) for doc_id, text in rows
    }
    assert collect_by_id(result, *ADDED_COLUMNS, "restored") == expected
    assert {row[1] for row in expected.values()} == {"plain", "psm", "spm"}


def test_handles_very_long_texts(spark):
    rows = list(
        enumerate(
            [
                generate_text(random.Random(2), 500_000),
                "x" * 3_000_000,
                " " * 3_000_000 + "a b  ",
            ]
        )
    )
    result = fill_in_middle(documents(spark, rows), rearranged_percent=100)
    assert collect_by_id(result, *ADDED_COLUMNS) == {
        doc_id: reference_infill(doc_id, text, 100) for doc_id, text in rows
    }


def test_supports_custom_sentinels(spark):
    sentinels = Sentinels("<fim_prefix>", "<fim_suffix>", "▁middle")
    rows = [(i, "one <P> two <fim_ three ▁ four") for i in range(60)]
    result = fill_in_middle(documents(spark, rows), 100, 50, sentinels=sentinels)
    assert set(collect_by_id(result, "form").values()) == {"psm", "spm"}
    assert collect_by_id(
        result.withColumn(
            "text", restore_original_text(col("output"), col("form"), sentinels)
        ),
        "text",
    ) == dict(rows)
    with pytest.raises(ValueError, match="ends as it begins"):
        Sentinels(middle="##")


def test_handles_edge_case_rows(spark):
    corpus = documents(
        spark, [(1, None), (2, ""), (None, "a b c"), *[(3, "a b c d")] * 2]
    )
    result = fill_in_middle(
        with_conflicting_columns(corpus, "form", "output", "_cuts", "_draws"), 100
    )
    empty_output = reference_infill(0, "")
    null_id_row = (None, 3, "plain", None, None, "a b c")
    assert collect_multiset(result, "doc_id", *ADDED_COLUMNS) == Counter(
        [
            (1, *empty_output),
            (2, *empty_output),
            null_id_row,
            *[(3, *reference_infill(3, "a b c d", 100))] * 2,
        ]
    )
    assert_input_columns_preserved(result, "_cuts", "_draws")
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_plan_has_one_udf_evaluation_and_no_shuffle(spark):
    plan = get_executed_plan(
        fill_in_middle(spark.range(5).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
