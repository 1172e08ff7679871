"""Test that sampling and approximate queries return valid results where no single answer is expected."""

from __future__ import annotations

from collections import Counter

import pytest

from reviewmill.queries import evaluation, features, layers, profiles
from tests.support import plain
from tests.support.frames import collect_multiset


@pytest.fixture(params=["odd_folder", "empty_folder", "medium_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_preview_samples_up_to_five_rows_per_table(spark, folder):
    train = plain.table(folder, "reviews_train")
    test = plain.table(folder, "reviews_test")
    tables = {
        ("bronze", "train"): [(row["review"], row["label"]) for row in train],
        ("bronze", "test"): [(row["review"], row["label"]) for row in test],
        ("silver", "train"): plain.silver(train),
        ("gold", "train"): plain.silver(train),
    }
    preview_rows = profiles.layer_preview(spark, folder).collect()
    assert len(preview_rows) == sum(min(5, len(rows)) for rows in tables.values())
    for table_key, rows in tables.items():
        sample = Counter(row[2:] for row in preview_rows if row[:2] == table_key)
        assert sample <= Counter(rows) and sample.total() == min(5, len(rows))


def test_extra_columns_come_from_same_source_row(spark, folder):
    raw_rows = plain.table(folder, "new_reviews")
    raw_by_id = {row["review_id"]: row for row in raw_rows}
    silver_rows = layers.silver_keeps_extra_columns(spark, folder).toArrow().to_pylist()
    assert sorted((row["review"], row["label"]) for row in silver_rows) == plain.silver(
        raw_rows
    )
    assert len(
        {(raw_by_id[row["review_id"]]["review"], row["label"]) for row in silver_rows}
    ) == len(silver_rows)
    for row in silver_rows:
        source = raw_by_id[row["review_id"]]
        text = plain.clean(source["review"])
        derived = {
            "review_length": len(text),
            "word_count": len(text.split(" ")),
            "label_idx": source["label"] - 1,
        }
        assert row == {**source, "review": text, **derived}


def test_vocabulary_estimates_are_within_tolerance(spark, folder):
    rows = features.approx_vocabulary_size(spark, folder).collect()
    stop_words = plain.stop_words(folder)
    assert sorted(row[0] for row in rows) == ["test", "train"]
    for split, n_tokens, distinct_tokens, distinct_slots in rows:
        silver_rows = plain.silver(plain.table(folder, f"reviews_{split}"))
        terms = [
            term for text, _ in silver_rows for term in plain.terms(text, stop_words)
        ]
        assert n_tokens == len(terms)
        assert distinct_tokens == pytest.approx(len(set(terms)), rel=0.03)
        assert distinct_slots == pytest.approx(
            len(set(map(plain.slot, terms))), rel=0.03
        )


def test_binned_auc_approximates_exact_auc(spark, folder):
    test = plain.labelled(plain.table(folder, "reviews_test"))
    (row,) = evaluation.auc_roc_binned(spark, folder).collect()
    assert row.n_rows == len(test)
    assert row.auc_roc == (
        pytest.approx(plain.model_in_service(folder).quality(test)[2], abs=0.0012)
        if test
        else None
    )


def test_samples_are_subsets_of_predictions_and_errors(spark, folder):
    model = plain.model_in_service(folder)
    test = plain.labelled(plain.table(folder, "reviews_test"))
    predictions = [(text, label, float(model.margin(text) > 0)) for text, label in test]
    candidates_by_kind = {
        "predictions": predictions,
        "errors": [row for row in predictions if row[1] != row[2]],
    }

    samples_df = evaluation.prediction_and_error_samples(spark, folder)
    for kind, rows in candidates_by_kind.items():
        sample = collect_multiset(
            samples_df.filter(samples_df.sample_kind == kind),
            "review",
            "label_idx",
            "prediction",
        )
        assert sample <= Counter(rows) and sample.total() == min(10, len(rows))
    assert all(
        row.probability == pytest.approx(plain.sigmoid(model.margin(row.review)))
        for row in samples_df.collect()
    )
