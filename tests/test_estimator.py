"""Tests for ReviewClassifier as an MLlib pipeline stage. All reviews are synthetic."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder

from reviewmill.config import TrainingParams
from reviewmill.operators import classifier
from reviewmill.operators.classifier import LabelError, train_classifier
from reviewmill.operators.estimator import ReviewClassifier
from reviewmill.operators.features import Featurizer
from tests.support import datasets, plain
from tests.support.frames import collect_multiset, create_df

TONES = ["negative", "positive"]


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame with custom input column names, plus columns whose names collide with the library's."""
    rows = [
        (text, TONES[label], "mine", "mine")
        for text, label in plain.labelled(datasets.reviews(150, seed=1))
    ]
    return create_df(
        spark, rows, "body string, tone string, margin string, review string"
    )


def build_pipeline(**params) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="tone", outputCol="target", stringOrderType="alphabetAsc"
            ),
            ReviewClassifier(
                inputCol="body", labelCol="target", predictionCol="guess", **params
            ),
            IndexToString(inputCol="guess", outputCol="guessed_tone", labels=TONES),
        ]
    )


def test_pipeline_saves_and_loads_before_and_after_fit(table, tmp_path):
    build_pipeline(
        numFeatures=512, regParam=0.2, minDocFreq=2, stopWords=["lamp"]
    ).save(str(tmp_path / "unfitted"))
    Pipeline.load(str(tmp_path / "unfitted")).fit(table).save(str(tmp_path / "fitted"))
    fitted = PipelineModel.load(str(tmp_path / "fitted"))

    params = TrainingParams(num_features=512, reg_param=0.2, min_doc_freq=2)
    assert (
        fitted.stages[1].training_params(),
        fitted.stages[1].model.featurizer.stop_words,
    ) == (params, ("lamp",))
    labelled_df = table.selectExpr(
        "body AS review", "int(tone = 'positive') AS label_idx"
    )
    expected_rows = (
        train_classifier(labelled_df, params, Featurizer(["lamp"]))
        .model.predict(labelled_df)
        .collect()
    )
    for row, expected in zip(
        fitted.transform(table).collect(), expected_rows, strict=True
    ):
        assert list(row.rawPrediction) == pytest.approx(
            [-expected.margin, expected.margin]
        )
        assert list(row.probability) == pytest.approx(
            [1 - expected.probability, expected.probability]
        )
        assert (row.guessed_tone, row.margin, row.review) == (
            TONES[int(expected.prediction)],
            "mine",
            "mine",
        )


def test_cross_validator_tunes_classifier_params_in_pipeline(table, tmp_path):
    pipeline = build_pipeline(maxIter=5)
    grid = (
        ParamGridBuilder()
        .addGrid(pipeline.getStages()[1].numFeatures, [1, 512])
        .build()
    )
    evaluator = MulticlassClassificationEvaluator(
        labelCol="target", predictionCol="guess", metricName="logLoss"
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=2,
        seed=1,
    )
    cv.fit(table).save(str(tmp_path / "tuned"))
    assert (
        CrossValidatorModel.load(str(tmp_path / "tuned"))
        .bestModel.stages[1]
        .getNumFeatures()
        == 512
    )


def test_fit_multiple_hashes_text_once_per_feature_config(spark, monkeypatch):
    calls = []
    original_training_set = classifier.training_set
    monkeypatch.setattr(
        classifier,
        "training_set",
        lambda *args: calls.append(args) or original_training_set(*args),
    )
    train_df = create_df(
        spark,
        plain.labelled(datasets.reviews(60, seed=2)),
        "review string, label_idx int",
    )
    estimator = ReviewClassifier(numFeatures=64, maxIter=3)
    param_maps = [
        {estimator.regParam: 1.0},
        {estimator.stopWords: []},
        {estimator.regParam: 0.001},
    ]
    models = dict(estimator.fitMultiple(train_df, param_maps))
    assert len(calls) == 2 and estimator.getRegParam() == 0.01
    assert [models[index].getRegParam() for index in range(3)] == [1.0, 0.01, 0.001]
    assert (
        abs(models[0].model.coefficients).sum()
        < abs(models[2].model.coefficients).sum()
    )


def test_null_text_gets_null_scores_and_invalid_input_raises(spark):
    train_df = create_df(
        spark,
        [("good", 1.0), (None, 0.0), ("bad", 0.0)],
        "review string, label_idx double",
    )
    estimator = ReviewClassifier(numFeatures=64, minDocFreq=1, maxIter=3)
    model = estimator.fit(train_df)
    scored_df = model.transform(train_df)
    assert collect_multiset(
        scored_df.filter("review IS NULL"), "rawPrediction", "probability", "prediction"
    ) == {(None,) * 3: 1}
    with pytest.raises(ValueError, match="already has"):
        model.transform(scored_df)
    with pytest.raises(LabelError, match="1 training rows"):
        estimator.fit(train_df.replace(1.0, 0.5))
