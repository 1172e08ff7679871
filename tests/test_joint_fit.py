"""Tests comparing models trained in shared data passes with individual MLlib fits. All reviews are synthetic."""

from __future__ import annotations

import math

import pytest

from reviewmill.config import TrainingParams
from reviewmill.operators.classifier import TrainingSet, train_classifiers, training_set
from reviewmill.operators.features import Featurizer
from tests.support import datasets, plain
from tests.support.frames import create_df

LABELLED_SCHEMA = "review string, label_idx int"


def test_joint_fit_over_regularization_grid_matches_mllib(spark, monkeypatch):
    rows = [
        (f"always {text}", label)
        for text, label in plain.labelled(datasets.reviews(200, seed=4))
    ]
    train_df = create_df(spark, rows, LABELLED_SCHEMA)
    featurizer = Featurizer(num_features=128)
    hyperparams = [(0.01, 20), (1.0, 20), (30.0, 20), (0.0, 4), (0.1, 0)]
    grid = [
        TrainingParams(128, max_iter, reg_param) for reg_param, max_iter in hyperparams
    ]
    with training_set(train_df, featurizer) as train_set:
        individual_fits = list(map(train_set.fit, grid))

    monkeypatch.setattr(TrainingSet, "solve", lambda *args: pytest.fail("fitted alone"))
    for fit, expected in zip(
        train_classifiers(train_df, grid, featurizer), individual_fits, strict=True
    ):
        assert fit.objective_history == pytest.approx(
            expected.objective_history, abs=1e-9
        )
        assert fit.model.coefficients == pytest.approx(
            expected.model.coefficients, abs=1e-6
        )
        assert fit.model.intercept == pytest.approx(expected.model.intercept, abs=1e-6)


def test_models_are_intercept_only_without_frequent_tokens(spark):
    train_df = create_df(
        spark, [("a", 0), (None, 1), ("c", 1), ("", 1)], LABELLED_SCHEMA
    )
    grid = [
        TrainingParams(64, reg_param=0.1),
        TrainingParams(64),
        TrainingParams(64, elastic_net=0.5),
    ]
    fits = train_classifiers(train_df, grid, Featurizer([]))
    assert [fit.params for fit in fits] == grid
    assert [fit.model.intercept for fit in fits] == pytest.approx([math.log(3)] * 3)
