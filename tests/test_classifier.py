"""Test featurization, training and scoring against a stock MLlib pipeline and a pure-Python reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer

from reviewmill.config import TrainingParams
from reviewmill.operators.classifier import (
    SentimentModel,
    predict_per_model,
    train_classifier,
    training_set,
)
from reviewmill.operators.features import (
    Featurizer,
    SlotWeights,
    fit_idf,
    compute_idf_table,
    explode_sparse_vector,
)
from reviewmill.sources.inputs import InputTables
from tests.support import datasets, plain
from tests.support.frames import collect_multiset, create_df

LABELLED_SCHEMA = "review string, label_idx int"
LOW_DIM_PARAMS = TrainingParams(num_features=1024)


@pytest.fixture(scope="module")
def stock_pipeline(spark, small_folder):
    stages = [
        Tokenizer(inputCol="review", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="kept"),
        HashingTF(inputCol="kept", outputCol="counts"),
        IDF(inputCol="counts", outputCol="features", minDocFreq=5),
        LogisticRegression(labelCol="label_idx", maxIter=20, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(
        InputTables(spark, small_folder).labelled("train")
    )


def probabilities(model, df):
    return dict(model.predict(df).select("review", "probability").collect())


def mllib_probabilities(pipeline, df):
    return {
        text: class_probs[1]
        for text, class_probs in pipeline.transform(df)
        .select("review", "probability")
        .collect()
    }


def test_tokens_hash_to_known_slots(spark):
    slots = {
        "good": 113432,
        "bad": 145380,
        "terrible": 239452,
        "amazing!": 105358,
        "é": 33439,
        "": 249180,
    }
    assert (
        dict(
            Featurizer()
            .with_slot(create_df(spark, zip(slots), "token string"))
            .collect()
        )
        == slots
    )
    assert {token: plain.slot(token) for token in slots} == slots


def test_default_stop_words_remove_negations(spark, small_folder):
    assert set(Featurizer().stop_words) == plain.stop_words(small_folder)
    counts_df = Featurizer().count_terms(
        create_df(spark, [("not good", 1), ("good", 2)])
    )
    assert collect_multiset(
        explode_sparse_vector(counts_df, "term_counts", keep=[])
    ) == {(113432, 1.0): 2}


def test_term_counts_are_summed_on_hash_collision(spark):
    counts_df = Featurizer([], num_features=1).count_terms(
        create_df(spark, [("a b a", 1), (None, 2), (" ", 3)])
    )
    assert collect_multiset(
        explode_sparse_vector(counts_df, "term_counts", keep=["label"])
    ) == {(1, 0, 3.0): 1}


def test_idf_uses_document_frequency_and_ignores_rare_slots(spark):
    texts = ["six six five four"] * 4 + ["six five", "six"]
    counts_df = Featurizer([]).count_terms(
        create_df(spark, zip(texts), "review string")
    )
    weights = {
        row.slot: (row.doc_freq, row.idf)
        for row in compute_idf_table(counts_df).collect()
    }
    expected = {
        "six": (6, 0),
        "five": (5, pytest.approx(math.log(7 / 6))),
        "four": (4, 0),
    }
    assert weights == {plain.slot(word): weight for word, weight in expected.items()}
    assert list(fit_idf(counts_df, plain.NUM_FEATURES).slots) == sorted(
        map(plain.slot, ("six", "five"))
    )


@pytest.mark.parametrize("filled", [0, 1, 4])
def test_slot_weights_scale_counts_at_any_sparsity(spark, filled):
    counts_df = Featurizer([], num_features=4).count_terms(
        create_df(spark, [("a b c d e f g h i j", 1)])
    )
    weights = SlotWeights(4, np.arange(filled), np.full(filled, 0.5))
    (row,) = weights.scale(counts_df, "term_counts", "scaled").collect()
    assert list(row.scaled) == [
        count * 0.5 * (slot < filled) for slot, count in enumerate(row.term_counts)
    ]


def test_featurizer_limits_size_of_data_sent_to_executors():
    with pytest.raises(ValueError, match="num_features"):
        Featurizer([], num_features=2**30)
    with pytest.raises(ValueError, match="stop list"):
        Featurizer([str(i) for i in range(100_001)])


def test_trained_model_matches_stock_mllib_pipeline(
    spark, small_folder, stock_pipeline
):
    inputs = InputTables(spark, small_folder)
    model = train_classifier(inputs.labelled("train")).model
    test_df = inputs.labelled("test")
    assert probabilities(model, test_df) == pytest.approx(
        mllib_probabilities(stock_pipeline, test_df), abs=1e-6
    )


def test_from_pipeline_preserves_scores_on_raw_text(
    spark, small_folder, stock_pipeline
):
    edge_cases_df = create_df(spark, zip(datasets.EDGE_CASE_TEXTS), "review string")
    texts_df = (
        InputTables(spark, small_folder)
        .raw("test")
        .select("review")
        .union(edge_cases_df)
        .dropna()
    )
    imported_model = SentimentModel.from_pipeline(stock_pipeline)
    assert probabilities(imported_model, texts_df) == pytest.approx(
        mllib_probabilities(stock_pipeline, texts_df), abs=1e-12
    )


def test_from_pipeline_rejects_incompatible_pipelines(stock_pipeline):
    *feature_stages, classifier = stock_pipeline.stages
    with pytest.raises(ValueError, match="stages must be"):
        SentimentModel.from_pipeline(PipelineModel(feature_stages))
    with pytest.raises(ValueError, match="threshold"):
        SentimentModel.from_pipeline(
            PipelineModel([*feature_stages, classifier.copy().setThreshold(0.9)])
        )


def test_slot_present_in_every_row_has_zero_weight(spark):
    rows = [
        (f"always {row['review']}", row["label"] - 1)
        for row in datasets.reviews(60, seed=8)
    ]
    model = train_classifier(
        create_df(spark, rows, LABELLED_SCHEMA), LOW_DIM_PARAMS, Featurizer([])
    ).model
    index = list(model.slots).index(plain.slot("always", LOW_DIM_PARAMS.num_features))
    assert (model.idf[index], model.coefficients[index]) == (0, 0)


def test_model_is_intercept_only_without_frequent_tokens(spark):
    fit = train_classifier(
        create_df(spark, [("a", 0), ("b", 1), ("c", 1), ("", 1)], LABELLED_SCHEMA),
        LOW_DIM_PARAMS,
        Featurizer([]),
    )
    assert (len(fit.model.slots), fit.model.intercept) == (
        0,
        pytest.approx(math.log(3)),
    )
    assert fit.model.predict(
        create_df(spark, [("a", 1)])
    ).first().probability == pytest.approx(0.75)


@pytest.mark.parametrize(
    ("labels", "prediction"), [([1] * 6, 1.0), ([0] * 6, 0.0), ([], 0.0)]
)
def test_missing_class_produces_finite_constant_model(spark, labels, prediction):
    fit = train_classifier(
        create_df(spark, [("good", label) for label in labels], LABELLED_SCHEMA),
        LOW_DIM_PARAMS,
    )
    assert math.isfinite(fit.model.intercept) and not fit.model.coefficients.any()
    assert (
        fit.model.predict(create_df(spark, [("good", 1)])).first().prediction
        == prediction
    )


def test_training_set_rejects_mismatched_feature_params(spark):
    with training_set(
        create_df(spark, [("good", 1)], LABELLED_SCHEMA), Featurizer([], 16)
    ) as train_set:
        with pytest.raises(ValueError, match="other features"):
            train_set.fit(LOW_DIM_PARAMS)


def test_models_with_different_featurizers_are_scored_in_one_pass(spark):
    def make_model(stop_words, num_features):
        slots = np.array([plain.slot("good", num_features)])
        return SentimentModel(
            Featurizer(stop_words, num_features), slots, np.ones(1), np.ones(1), -1.0
        )

    models = {
        1: make_model([], 64),
        2: make_model(["good"], 64),
        3: make_model([], 4096),
    }
    scored_df = predict_per_model(
        create_df(spark, [("good good", 1), ("good", 2), (None, 3)]), models
    )
    assert set(
        collect_multiset(scored_df, "label", "model_version", "margin", "prediction")
    ) == {
        *((1, *score) for score in ((1, 1.0, 1.0), (2, -1.0, 0.0), (3, 1.0, 1.0))),
        *(
            (2, version, margin, 0.0)
            for version, margin in ((1, 0.0), (2, -1.0), (3, 0.0))
        ),
        *((3, version, None, None) for version in models),
    }
