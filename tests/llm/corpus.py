"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_df(spark, rows, schema).repartition(3)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, including long and accented ones."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        f"w{word_id}{'é' * (word_id % 3)}{'longerword' * (word_id % 7 == 0)}"
        for word_id in word_ids
    ]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` random positions replaced by new words."""
    words = list(words)
    for position in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[position] = f"new{rng.getrandbits(32)}"
    return words


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, all set to 'mine'."""
    internal_names = (
        "row",
        "found",
        "_found",
        "text_hash",
        "_text_hash",
        "_doc_id",
        "_fields",
        "line",
        "place",
        "a.b",
    )
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*internal_names, *names))
    )


def assert_input_columns_preserved(result: DataFrame, *names: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    preserved_df = result.select(
        *(
            f"`{name}`"
            for name in (
                "row",
                "found",
                "_found",
                "text_hash",
                "_doc_id",
                "a.b",
                *names,
            )
        )
    )
    assert {value for row in preserved_df.collect() for value in row} == {"mine"}
