"""Tests for the quality and toxicity classifiers. The toxic words and low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from reviewmill.llm import quality, text_cnn
from reviewmill.llm.learning import clean_binary_labels, is_held_out
from reviewmill.llm.quality import (
    QualityModel,
    fit_quality,
    minimise_risk,
    score_quality,
)
from reviewmill.llm.text_cnn import CnnConfig, compute_gradients, hash_words, train_cnn
from reviewmill.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    fit_language_thresholds,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import collect_multiset, create_df

SCHEMA = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, label int"
TOXIC_WORDS = ["grobble", "snarf", "zounderkite", "blüüg"]


def generate_toxicity_sample(rng: random.Random, is_toxic: bool) -> str:
    words = generate_words(rng, rng.randint(10, 200))
    for _ in range(2 * is_toxic):
        words.insert(
            rng.randint(0, len(words)), rng.choice(TOXIC_WORDS) + rng.choice(["", ","])
        )
    return " ".join(words)


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_words(rng, rng.randint(30, 200))
    return rng.choice(
        [
            " ".join(words).upper(),
            "$$$ ".join(words),
            " | ".join(words),
            " ".join(words[:1] * 80),
        ]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(13)
    rows = [(i, generate_toxicity_sample(rng, i % 4 == 0), "aa") for i in range(800)]
    labels = create_df(spark, [(i, int(i % 4 == 0)) for i in range(800)], LABELS)
    return fit_toxicity(
        documents(spark, rows, SCHEMA),
        labels,
        max_examples=150,
        shape=CnnConfig(min_steps=200),
    )


def test_holdout_split_uses_crc32_of_doc_id(spark):
    ids = create_df(spark, [(i,) for i in [*range(-5, 50), None]], "doc_id bigint")
    expected = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(-5, 50)} | {
        None: False
    }
    assert (
        collect_by_id(
            ids.withColumn("held_out", is_held_out(col("doc_id"))), "held_out"
        )
        == expected
    )


def test_drops_invalid_and_conflicting_labels(spark):
    labels = create_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 0)],
        LABELS,
    )
    assert collect_multiset(clean_binary_labels(labels)) == Counter([(1, 1), (5, 0)])


@pytest.mark.parametrize("good_share", [0.5, 0.85])
def test_quality_model_learns_without_negative_labels(spark, good_share):
    rng = random.Random(14)
    is_good = [rng.random() < good_share for _ in range(2500)]
    corpus = documents(
        spark,
        [
            (
                i,
                (
                    generate_text(rng, rng.randint(30, 200))
                    if ok
                    else generate_low_quality_text(rng)
                ),
            )
            for i, ok in enumerate(is_good)
        ],
    )
    trusted_ids = create_df(
        spark, [(i,) for i in range(1200) if is_good[i]], "doc_id bigint"
    )
    model = fit_quality(corpus, trusted_ids, max_examples=1500)
    assert model.prior == pytest.approx(good_share, abs=0.04)
    scores = collect_by_id(score_quality(corpus, model), "score")
    assert np.mean([(scores[i] >= 0.3) == is_good[i] for i in range(1200, 2500)]) > 0.97


@pytest.mark.parametrize(("shift", "goes_negative"), [(0.0, False), (1.5, True)])
def test_fit_minimises_non_negative_pu_risk(monkeypatch, shift, goes_negative):
    """Positives of higher quality than any unlabelled text would push the negative-class risk estimate below zero."""
    rng, prior = np.random.default_rng(22), 0.6
    positives = rng.normal(0.3 + shift, size=(150, 3))
    unlabelled = np.vstack([positives - shift, rng.normal(-0.3, size=(100, 3))])
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.02
    negative_class_risks = []

    def compute_risk(theta: np.ndarray) -> float:
        margins = (
            (features - mean) / scale @ theta[:3] + theta[3]
            for features in (positives, unlabelled)
        )
        positive_score, unlabelled_score = (
            np.mean(1 / (1 + np.exp(-margin))) for margin in margins
        )
        negative_class_risks.append(
            (unlabelled_score - prior * positive_score) / (1 - prior)
        )
        return (
            1
            - positive_score
            + max(negative_class_risks[-1], 0)
            + 0.001 * theta[:3] @ theta[:3]
        )

    theta, squared_gradient_sum = (
        np.append(scale, -np.quantile((unlabelled - mean).sum(axis=1), 1 - prior)),
        1e-3,
    )
    for _ in range(30):
        gradient = (
            np.array(
                [
                    compute_risk(theta + step) - compute_risk(theta - step)
                    for step in 1e-6 * np.eye(4)
                ]
            )
            / 2e-6
        )
        squared_gradient_sum += gradient**2
        theta -= 0.2 * gradient / np.sqrt(squared_gradient_sum)

    monkeypatch.setattr(quality, "_STEPS", 30)
    model = minimise_risk(
        positives, unlabelled, prior, QualityModel(np.ones(3), 0.0, 0.5)
    )
    assert model.margins(unlabelled) == pytest.approx(
        (unlabelled - mean) / scale @ theta[:3] + theta[3], abs=1e-5
    )
    assert (min(negative_class_risks) < 0) == goes_negative


def test_quality_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a few plain words")] * 2,
        (None, "a few plain words"),
        (4, "$ " * 600_000),
    ]
    corpus = with_conflicting_columns(
        documents(spark, rows), "score", "features", "trusted"
    )
    trusted_ids = create_df(spark, [(3,), (3,), (None,), (99,)], "doc_id bigint")
    result = score_quality(corpus, fit_quality(corpus, trusted_ids))
    scores = collect_by_id(result, "score")
    assert result.count() == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[3] == pytest.approx(scores[None])
    assert_input_columns_preserved(result, "features", "trusted")

    untrained_model = fit_quality(corpus.limit(0), trusted_ids)
    assert set(
        collect_by_id(score_quality(corpus, untrained_model), "score").values()
    ) == {0.5}
    assert score_quality(corpus.limit(0), untrained_model).collect() == []


def test_gradients_match_finite_differences():
    rng = random.Random(15)
    examples = [
        hash_words([generate_toxicity_sample(rng, i % 2 == 1).encode()])[0]
        for i in range(20)
    ]
    model = train_cnn(examples, np.arange(20) % 2, CnnConfig(min_steps=3, epochs=0))
    model.embeddings[:-1] = np.random.default_rng(15).normal(
        size=model.embeddings[:-1].shape
    )
    indices = model.rows_of(examples[0])
    filter_grad, bias_grad, output_grad, grad_indices, grad_values = compute_gradients(
        model, indices, model.evidence[indices], 0
    )
    embedding_grad = np.zeros_like(model.embeddings)
    np.add.at(embedding_grad, grad_indices, grad_values)
    embedding_grad[-1] = 0

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = replace(model, **{name: getattr(model, name) + delta})
        pooled, _ = perturbed.pool(perturbed.inputs(indices, model.evidence[indices]))
        return float(
            np.logaddexp(0, pooled @ perturbed.output[:-1] + perturbed.output[-1])
        )

    for name, gradient in {
        "filters": filter_grad,
        "filter_bias": bias_grad,
        "output": output_grad,
        "embeddings": embedding_grad,
    }.items():
        step = 0.002 * gradient / np.linalg.norm(gradient)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 0.004 == pytest.approx(np.linalg.norm(gradient), rel=0.05)


def test_scores_match_naive_convolution(toxicity_model):
    network = toxicity_model.network
    rng = random.Random(21)
    index_by_hash = {
        hash_value: index for index, hash_value in enumerate(network.hashes.tolist())
    }
    texts = [
        b"",
        b"never-seen",
        *(
            generate_toxicity_sample(rng, is_toxic).encode()
            for is_toxic in (True, False)
        ),
    ]
    expected = []
    for text in texts:
        indices = [
            [index_by_hash.get(hash_value, -1) for hash_value in pair]
            for pair in hash_words([text])[0].tolist()
        ]
        inputs = [
            [*network.embeddings[pair].sum(axis=0), *network.evidence[pair]]
            for pair in indices
        ]
        windows = [sum(inputs[start : start + 3], []) for start in range(len(inputs))]
        margin = network.output[-1]
        for kernel, bias, output_weight in zip(
            network.filters, network.filter_bias, network.output
        ):
            margin += output_weight * max(
                [
                    0,
                    *(
                        bias + sum(a * b for a, b in zip(kernel, window))
                        for window in windows
                    ),
                ]
            )
        expected.append(1 / (1 + math.exp(-margin)))
    assert network.scores(texts) == pytest.approx(expected, rel=1e-4)


def test_wide_filters_learn_word_order():
    rng = random.Random(16)
    texts = [
        f"{generate_text(rng, 3)} {'you fool' if i % 2 else 'fool you'} {generate_text(rng, 3)}".encode()
        for i in range(600)
    ]
    model = train_cnn(
        [hash_words([text])[0] for text in texts[:500]], np.arange(500) % 2
    )
    assert np.mean((model.scores(texts[500:]) >= 0.5) == np.arange(100) % 2) > 0.95


def test_scores_are_independent_of_pooling_block_size(toxicity_model, monkeypatch):
    texts = [
        generate_toxicity_sample(random.Random(seed), seed % 2 == 0).encode()
        for seed in range(10)
    ]
    expected = toxicity_model.network.scores(texts)
    monkeypatch.setattr(text_cnn, "_BLOCK_WORDS", 7)
    assert toxicity_model.network.scores(texts) == pytest.approx(expected, rel=1e-4)


def test_detects_toxicity_in_unseen_documents(spark, toxicity_model):
    assert toxicity_model.unseen.count() >= 500
    rng = random.Random(17)
    corpus = documents(
        spark,
        [
            (i, generate_toxicity_sample(rng, i % 2 == 1), "aa")
            for i in range(1000, 1200)
        ],
        SCHEMA,
    )
    predictions = collect_by_id(score_toxicity(corpus, toxicity_model), "rejected")
    assert np.mean([rejected == i % 2 for i, rejected in predictions.items()]) > 0.98


def test_fits_threshold_per_language(spark):
    scores_by_lang = {
        "strict": (0.055, 0.205),
        "lax": (0.805, 0.955),
        None: (0.105, 0.905),
    }
    rows = [
        (lang, score, label)
        for lang, scores in scores_by_lang.items()
        for label, score in enumerate(scores)
    ] * 20
    scored_df = create_df(
        spark,
        [*rows, ("rare", 0.0, 0), ("rare", 1.0, 1)],
        "lang string, score double, label int",
    )
    unsmoothed_df, _ = fit_language_thresholds(scored_df, borrowed=0)
    assert dict(unsmoothed_df.collect()) == {
        "strict": 0.2,
        "lax": 0.81,
        None: 0.5,
        "rare": 0.5,
    }

    # A language with very few labels is smoothed towards the global threshold.
    smoothed_df, global_threshold = fit_language_thresholds(
        scored_df.filter("lang IN ('lax', 'rare')")
    )
    assert (
        dict(smoothed_df.collect()) == {"lax": 0.81, "rare": 0.81}
        and global_threshold == 0.81
    )


def test_thresholds_match_grid_search(spark):
    rng = random.Random(19)
    lang_params = {"large": (600, 9), "medium": (60, 2), "small": (6, 4)}
    labels = [
        (lang, int(rng.random() < 0.2))
        for lang, (size, _) in lang_params.items()
        for _ in range(size)
    ]
    rows = [
        (lang, rng.betavariate(1 + 4 * label, lang_params[lang][1]), label)
        for lang, label in labels
    ]

    def compute_f1_and_std_error(target_lang: str, cutoff: int) -> tuple[float, float]:
        weighted = [
            ((lang == target_lang) + 20 / len(rows), score >= cutoff / 100, label)
            for lang, score, label in rows
        ]
        denominator = sum(
            weight * (rejected + label) for weight, rejected, label in weighted
        )
        f1 = (
            2
            * sum(weight for weight, rejected, label in weighted if rejected and label)
            / denominator
        )
        return f1, math.sqrt(f1 * (1 - f1) / denominator)

    thresholds = dict(
        fit_language_thresholds(
            create_df(spark, rows, "lang string, score double, label int")
        )[0].collect()
    )
    for lang in lang_params:
        metrics = {
            cutoff: compute_f1_and_std_error(lang, cutoff) for cutoff in range(1, 100)
        }
        min_f1 = max(f1 - std_error for f1, std_error in metrics.values())
        assert (
            thresholds[lang]
            == min(
                (abs(cutoff - 50), cutoff)
                for cutoff, (f1, _) in metrics.items()
                if f1 >= min_f1
            )[1]
            / 100
        )
    assert len(set(thresholds.values())) == 3


def test_calibration_uses_out_of_fold_scores(spark):
    # Only a token unique to each pair of texts predicts the label. Two thirds have their pair in the training folds.
    rng = random.Random(20)
    rows = [
        (i, f"{generate_text(rng, 5)} {i // 2:04}own {generate_text(rng, 5)}", "aa")
        for i in range(300)
    ]
    model = fit_toxicity(
        documents(spark, rows, SCHEMA),
        create_df(spark, [(i, i // 2 % 2) for i in range(300)], LABELS),
    )
    fold_scores = collect_by_id(model.seen, "fold_score")
    in_sample_scores = model.network.scores([text.encode() for _, text, _ in rows])
    accuracies = [
        np.mean([(scores[i] >= 0.5) == i // 2 % 2 for i in range(300)])
        for scores in (in_sample_scores, fold_scores)
    ]
    assert accuracies[0] > 0.97 and accuracies[1] < 0.9


def test_toxicity_handles_edge_case_rows(spark, toxicity_model):
    toxic_text = "w1é grobble snarf"
    rows = [
        (-1, None, "aa"),
        (-2, "", None),
        *[(-3, toxic_text, "zz")] * 2,
        (None, toxic_text, None),
        (None, "w1é", "aa"),
    ]
    rows.append((-4, "w1é " * 400_000 + toxic_text, "aa"))
    corpus = with_conflicting_columns(
        documents(spark, rows, SCHEMA), "score", "_lang", "label"
    )
    result = score_toxicity(corpus, toxicity_model)
    assert collect_multiset(result, "doc_id", "threshold", "rejected") == Counter(
        (doc_id, 0.5, toxic_text in (text or "")) for doc_id, text, _ in rows
    )
    assert_input_columns_preserved(result, "_lang", "label")

    filtered_df = drop_toxic(corpus, toxicity_model)
    assert filtered_df.columns == corpus.columns
    assert collect_multiset(filtered_df, "doc_id", "score") == Counter(
        [(-1, "mine"), (-2, "mine"), (None, "mine")]
    )


def test_toxicity_model_without_labels_rejects_nothing(spark):
    corpus = documents(spark, [(1, "grobble", "aa")], SCHEMA)
    model = fit_toxicity(corpus.limit(0), create_df(spark, [], LABELS))
    assert collect_by_id(score_toxicity(corpus, model), "rejected") == {1: False}
    assert score_toxicity(corpus.limit(0), model).collect() == []
