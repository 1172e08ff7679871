"""Test evaluation metrics against a brute-force pairwise reference and MLlib's evaluators."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, lit

from reviewmill.operators import metrics
from reviewmill.operators.classifier import predicted_class
from reviewmill.runtime import session_settings
from tests.support import plain
from tests.support.frames import create_df

# Disable AQE coalescing so the ROC AUC score ranges stay in separate partitions, as they do on large inputs.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def scored(spark, labels, margins):
    df = create_df(
        spark, zip(labels, margins), "label_idx int, margin double"
    ).repartition(3)
    return df.withColumn("prediction", predicted_class(col("margin")))


def generate_noisy_scores(
    seed: int, positive_share: float, tied_share: float
) -> tuple[list[int], list[float]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < positive_share) for _ in range(4000)]
    margins = [
        (
            rng.choice((0.25, 0.2501))
            if rng.random() < tied_share
            else rng.gauss(label - 0.5, 1)
        )
        for label in labels
    ]
    return labels, margins


def test_metrics_match_hand_computed_values(spark):
    scored_df = scored(
        spark, [1, 1, 0, 1, 1, 0, 1, 0], [0.4, 0.3, 0.3, 0.1, -0.1, -0.2, -0.3, -0.4]
    )
    assert metrics.evaluate(scored_df).collect() == [
        pytest.approx((8, 5, 3, 0.625, 0.630952, 0.7), abs=1e-6)
    ]
    assert metrics.confusion_matrix(scored_df).collect() == [
        (0, 0.0, 2),
        (0, 1.0, 1),
        (1, 0.0, 2),
        (1, 1.0, 3),
    ]
    assert sorted(metrics.per_class_metrics(scored_df).collect()) == [
        pytest.approx((0, 3, 4, 2, 1 / 2, 2 / 3, 4 / 7)),
        pytest.approx((1, 5, 4, 3, 3 / 4, 3 / 5, 2 / 3)),
    ]


@pytest.mark.parametrize(
    ("positive_share", "tied_share"),
    [(0.5, 0), (0.5, 0.6), (0.01, 0.3), (0.99, 0), (0.4, 1)],
)
def test_auc_handles_ties_and_class_imbalance(spark, positive_share, tied_share):
    labels, margins = generate_noisy_scores(1, positive_share, tied_share)
    scored_df = scored(spark, labels, margins)
    expected = plain.quality(labels, margins)
    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert metrics.evaluate(scored_df).first()[3:] == pytest.approx(
            expected, abs=1e-12
        )
    assert metrics.binned_auc(scored_df).first() == pytest.approx(
        (len(labels), expected[2]), abs=0.0012
    )


def test_groups_are_evaluated_independently(spark):
    first_group = generate_noisy_scores(2, 0.5, 0.2)
    second_group = generate_noisy_scores(3, 0.2, 0)
    combined_df = scored(spark, *first_group).withColumn("group", lit(1))
    combined_df = combined_df.unionByName(
        scored(spark, *second_group).withColumn("group", lit(2))
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        results = sorted(metrics.evaluate(combined_df, by=["group"]).collect())
    assert [row[4:] for row in results] == [
        pytest.approx(plain.quality(*group)) for group in (first_group, second_group)
    ]


def test_metrics_match_mllib_evaluators(spark):
    scored_df = scored(spark, *generate_noisy_scores(4, 0.3, 0.1))
    class_evaluators = [
        MulticlassClassificationEvaluator(labelCol="label_idx", metricName=name)
        for name in ("accuracy", "f1")
    ]
    auc_evaluator = BinaryClassificationEvaluator(
        labelCol="label_idx", rawPredictionCol="margin", numBins=0
    )
    expected = [
        evaluator.evaluate(scored_df)
        for evaluator in (*class_evaluators, auc_evaluator)
    ]
    assert metrics.evaluate(scored_df).first()[3:] == pytest.approx(expected)


def test_single_class_has_null_auc_and_unpredicted_class_has_zero_precision(spark):
    scored_df = scored(spark, [1, 1], [-1.0, 0.0])
    assert metrics.evaluate(scored_df).collect() == [(2, 2, 0, 0.0, 0.0, None)]
    assert metrics.binned_auc(scored_df).collect() == [(2, None)]
    assert metrics.per_class_metrics(scored_df).collect() == [
        (1, 2, 0, 0, 0.0, 0.0, 0.0)
    ]
