"""Tests for text normalization, length metrics and tokenization."""

from __future__ import annotations

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from reviewmill.functions import text
from tests.support import plain
from tests.support.frames import create_df, apply_column_function

# Random strings biased toward characters that the text functions treat specially.
noisy_texts = st.lists(
    st.text("<>/ \t\n\x0b\x0c\r\xa0　aB&İΣ\U0001f600", max_size=12),
    min_size=150,
    max_size=200,
)


def test_normalization_removes_tags_and_extra_whitespace_only(spark):
    cases = {
        "<b>Works</b>  well": "Works well",
        "un<i>real</i>": "un real",
        "a < b and c > d": "a d",
        "<a\nhref>x": "x",
        "x <> y &amp; z < w": "x <> y &amp; z < w",
        "<script>alert(1)</script>": "alert(1)",
        "a\x0bb\x0c\r\nc ": "a b c",
        "\xa0a\xa0b": "\xa0a\xa0b",
        "\t": "",
        "<br/>": "",
        None: None,
    }
    assert apply_column_function(spark, text.normalize_text, list(cases)) == list(
        cases.values()
    )


@given(noisy_texts)
def test_normalization_matches_reference_and_is_idempotent(spark, texts):
    normalized = apply_column_function(spark, text.normalize_text, texts)
    assert normalized == [plain.clean(value) for value in texts]
    assert apply_column_function(spark, text.normalize_text, normalized) == normalized


def test_normalization_handles_unclosed_brackets_in_linear_time(spark):
    brackets = "<" * 1_000_000
    start_time = time.monotonic()
    assert apply_column_function(
        spark, text.normalize_text, [brackets, "<b>" + brackets]
    ) == [brackets, brackets]
    assert time.monotonic() - start_time < 30


def test_distinguishes_empty_from_blank_text(spark):
    values = [None, "", "   ", "\t", "\xa0", "a"]
    assert apply_column_function(spark, text.is_empty, values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert apply_column_function(spark, text.has_content, values) == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_length_counts_code_points_and_empty_text_has_one_word(spark):
    values = ["ok \U0001f600", "a\xa0b", "", None]
    assert apply_column_function(spark, text.char_length, values) == [4, 3, 0, None]
    assert apply_column_function(spark, text.count_words, values) == [2, 1, 1, None]


@pytest.mark.parametrize(
    ("value", "tokens"),
    [
        ("Wow! It's", ["wow!", "it's"]),
        ("A  b", ["a", "", "b"]),
        (" a \n", ["", "a"]),
        ("", [""]),
        (" \t", []),
        ("İ ΟΔΟΣ", ["i̇", "οδος"]),
        (None, None),
    ],
)
def test_tokenize(spark, value, tokens):
    assert apply_column_function(spark, text.tokenize, [value]) == [tokens]


@given(noisy_texts)
def test_tokenize_matches_reference(spark, texts):
    assert apply_column_function(spark, text.tokenize, texts) == [
        plain.tokens(value) for value in texts
    ]


def test_tokenize_matches_mllib_tokenizer(spark, small_folder):
    reviews_df = create_df(spark, plain.table(small_folder, "reviews_train")).dropna()
    tokenized_df = Tokenizer(inputCol="review", outputCol="theirs").transform(
        reviews_df
    )
    tokenized_df = tokenized_df.withColumn("ours", text.tokenize(col("review")))
    assert tokenized_df.filter("ours != theirs").isEmpty()


def test_remove_stop_words_matches_whole_tokens_only(spark):
    def make_stop_word_filter(stop_words):
        return lambda column: text.remove_stop_words(text.tokenize(column), stop_words)

    texts = ["Not not, good  it's good", None]
    assert apply_column_function(
        spark, make_stop_word_filter(["not", "it's"]), texts
    ) == [["not,", "good", "", "good"], None]
    assert apply_column_function(spark, make_stop_word_filter([]), ["not good"]) == [
        ["not", "good"]
    ]
