"""Test class probability metrics against a pure-Python reference. All probabilities and reviews are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from reviewmill.cli import main
from reviewmill.operators.class_scores import class_report, reliability
from reviewmill.plans.chain import get_model_registry
from reviewmill.plans.layers import write_gold_from_raw
from reviewmill.queries.training import RATINGS, rating_probability_report
from tests.support import plain
from tests.support.frames import create_df
from tests.test_registry import PARAMS, model

SCORED_SCHEMA = "label_idx int, prediction double, probabilities array<double>"
CLASSES = (-2, 0, 3, 9)


def generate_scores() -> list[tuple]:
    """Generate scored rows with many ties and probabilities of exactly 0 or 1.

    No row has label 9, and some have label 7, which is not one of the model's classes.
    """
    rng, rows = random.Random(1), []
    while len(rows) < 400:
        label = rng.choice([-2, 0, 0, 3, 7])
        weights = [
            rng.choice([0, 0, 1, 3]) + rng.randint(0, 2) * (class_label == label)
            for class_label in CLASSES
        ]
        if any(weights):
            rows.append(
                (
                    label,
                    float(CLASSES[weights.index(max(weights))]),
                    [w / sum(weights) for w in weights],
                )
            )
    return rows


ROWS = generate_scores()
INVALID_ROWS = [(None, 0.0, [0.0, 1.0, 0.0, 0.0]), (0, None, None)]


def reference_class_metrics(label: int) -> tuple:
    positives = [
        dict(zip(CLASSES, probs)) for actual, _, probs in ROWS if actual == label
    ]
    negatives = [
        dict(zip(CLASSES, probs)) for actual, _, probs in ROWS if actual != label
    ]
    if not positives:
        return 0, None, None, None, None
    concordance = (
        (pos[label] > neg[label]) + (pos[label] == neg[label]) / 2
        for pos in positives
        for neg in negatives
    )
    return (
        len(positives),
        fmean(-math.log(max(probs.get(label, 0), 1e-15)) for probs in positives),
        fmean(
            sum(
                (probs.get(class_label, 0) - (class_label == label)) ** 2
                for class_label in {*CLASSES, label}
            )
            for probs in positives
        ),
        fmean(
            1 + sum(prob > probs.get(label, -1) for prob in probs.values())
            for probs in positives
        ),
        fmean(concordance) if label in CLASSES else None,
    )


def test_losses_ranks_and_auc_match_reference(spark):
    report = {
        row[0]: row[1:]
        for row in class_report(
            create_df(spark, ROWS + INVALID_ROWS, SCORED_SCHEMA), CLASSES
        ).collect()
    }
    assert report == {
        label: pytest.approx(reference_class_metrics(label)) for label in (*CLASSES, 7)
    }


def test_reliability_assigns_probability_one_to_last_bin(spark):
    bins = defaultdict(list)
    for label, prediction, probs in ROWS:
        bins[min(int(max(probs) * 4), 3)].append((max(probs), label == prediction))
    actual = {
        row[0]: row[1:]
        for row in reliability(
            create_df(spark, ROWS + INVALID_ROWS, SCORED_SCHEMA), 4
        ).collect()
    }
    assert actual == {
        bin_index: pytest.approx((len(rows), *map(fmean, zip(*rows))))
        for bin_index, rows in bins.items()
    }


def test_assess_rejects_binary_model(spark, warehouse):
    write_gold_from_raw(warehouse, {"test": create_df(spark, [("fine", 2)])})
    get_model_registry(warehouse, "binary").register(
        model(1.0), PARAMS, "run", warehouse.read("gold_test")
    )
    with pytest.raises(ValueError, match="not a multiclass model"):
        main(
            [
                "assess",
                "--namespace",
                warehouse.namespace,
                "--location",
                warehouse.location,
                "--model",
                "binary",
            ]
        )


def test_report_covers_all_rated_test_reviews_and_beats_random_baseline(
    spark, medium_folder
):
    labels = (
        label for _, label in plain.silver(plain.table(medium_folder, "reviews_test"))
    )
    report = {
        row.label_idx + 1: row
        for row in rating_probability_report(spark, medium_folder).collect()
    }
    assert Counter({label: row.n_rows for label, row in report.items()}) == Counter(
        x for x in labels if x in RATINGS
    )
    assert all(
        report[label].auc_roc > 0.75 and report[label].mean_rank < 1.4
        for label in (1, 2)
    )


def test_empty_input_returns_empty_report(spark, empty_folder):
    assert rating_probability_report(spark, empty_folder).collect() == []
