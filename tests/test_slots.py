"""Test batched feature hashing against MLlib's row-by-row hashing. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from reviewmill.config import TrainingParams
from reviewmill.functions.slots import slot_counts
from reviewmill.operators.classifier import (
    train_classifier,
    training_set,
    add_margin_columns,
)
from reviewmill.operators.estimator import ReviewClassifier
from reviewmill.operators.features import Featurizer
from tests.support import datasets, plain
from tests.support.frames import create_df

LABELLED_SCHEMA = "review string, label_idx int"


def edge_case_texts_df(spark):
    rng = random.Random(0)
    alphabet = "abcXYZ.éİΣß盖😀\x00 " + "   \t\n\v\f\r"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)
    ]
    long_tokens = " ".join("x" * length for length in (*range(1, 90), 50_001))
    texts = [
        *datasets.EDGE_CASE_TEXTS,
        None,
        "",
        " ",
        "\t\n",
        " a  b ",
        "the",
        "a " * 70_000,
        long_tokens,
        *random_texts,
    ]
    return create_df(spark, zip(texts), "review string")


@pytest.mark.parametrize(
    ("stop_words", "width"), [(["the", "a", "é"], 262144), ([""], 7), ([], 1)]
)
def test_packed_slot_counts_match_mllib(spark, stop_words, width):
    featurizer = Featurizer(stop_words, width)
    batched_counts = slot_counts(featurizer.packed_slots(col("review")), width)
    rows = (
        featurizer.count_terms(edge_case_texts_df(spark))
        .select("term_counts", batched_counts)
        .collect()
    )
    assert len(rows) > 300 and all(expected == actual for expected, actual in rows)


@pytest.mark.parametrize("text", [None, " ", "the"])
def test_batch_without_tokens_returns_empty_packed_slots(spark, text):
    df = create_df(spark, [(text,)], "review string")
    assert df.select(Featurizer().packed_slots(col("review"))).first()[0] == b""


def test_batched_margins_exactly_match_row_by_row_margins(spark):
    train_df = create_df(
        spark, plain.labelled(datasets.reviews(80, seed=3)), LABELLED_SCHEMA
    )
    model = train_classifier(
        train_df, TrainingParams(num_features=64, max_iter=3)
    ).model
    texts_df = edge_case_texts_df(spark).union(train_df.select("review"))
    rows = add_margin_columns(
        add_margin_columns(texts_df, {"single": model}), {"bulk": model}, in_bulk=True
    ).collect()
    assert len({row.single for row in rows}) > 50 and all(
        row.single == row.bulk for row in rows
    )


def test_pipeline_stage_uses_batched_hashing_for_fit_and_transform(spark, monkeypatch):
    monkeypatch.setattr(
        Featurizer, "hash_terms", lambda *args: pytest.fail("hashed row by row")
    )
    df = create_df(spark, [("good", 1), ("bad", 0)], LABELLED_SCHEMA)
    scored_df = ReviewClassifier(minDocFreq=1, maxIter=3).fit(df).transform(df)
    assert dict(scored_df.select("review", "prediction").collect()) == {
        "good": 1.0,
        "bad": 0.0,
    }


def test_training_vectors_include_only_slots_with_idf_weights(spark):
    df = create_df(
        spark,
        [("good good rare", 1), ("good bad", 1), ("bad", 0), ("other", 0)],
        LABELLED_SCHEMA,
    )
    with training_set(df, Featurizer([]), min_doc_freq=2) as training_data:
        assert list(training_data.idf.slots) == [plain.slot("good"), plain.slot("bad")]
        good_idf, bad_idf = training_data.idf.values
        vectors = sorted(
            list(row.features.toArray()[:3]) for row in training_data.vectors.collect()
        )
    assert vectors == [[0, 0], [0, bad_idf], [good_idf, bad_idf], [2 * good_idf, 0]]
