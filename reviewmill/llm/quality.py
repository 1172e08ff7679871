"""Score document quality with positive-unlabelled (PU) learning, using only trusted examples and unlabelled text.

The corpus is a mixture of positive (good) and negative (bad) documents; the positive fraction is the class prior.
The loss on the negatives is therefore the loss on the corpus minus the prior times the loss on the positives. Noise
can make this unbiased estimate negative, which leads to overfitting, so it is clamped at zero (nnPU: Kiryo et al.,
2017). The prior is estimated from the scores of the whole corpus (best bin estimation: Garg et al., 2021).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, floor, least, lit, xxhash64

from reviewmill.llm.learning import Adagrad, bounded_sample, sigmoid
from reviewmill.llm.staging import DOCUMENT_KEY, select_with_document_key, staging
from reviewmill.llm.words import TokenizedTexts, to_list_array, make_text_udf

# Training samples at most this many trusted and this many unlabelled documents, with a few dozen features each.
MAX_EXAMPLES = 20_000

_STEPS = 400
_PRIOR_BINS = 200
_CHARACTER_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0xC0, 0x100)),
    *(mark.encode() for mark in ".,|"),
    b"!?",
    b":;",
    b"\"'`",
    b"()[]{}<>",
    b"-_/\\@",
    b"#$%&*+=^~",
]
_CHARACTER_CLASS_MASK = np.array(
    [[byte in members for members in _CHARACTER_CLASSES] for byte in range(256)],
    np.float64,
)
_NUM_WORD_FEATURES = 7
NUM_FEATURES = len(_CHARACTER_CLASSES) + _NUM_WORD_FEATURES


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``extract_text_features``, with the estimated class prior of its training corpus."""

    weights: np.ndarray
    intercept: float
    prior: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1, where higher is better. Text is not truncated, and null is treated as empty."""
        score_udf = make_text_udf(
            lambda texts: {
                "score": sigmoid(self.margins(extract_text_features(texts)))
            },
            "score double",
        )
        return score_udf(text)["score"]


def fit_quality(
    documents: DataFrame, trusted: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a quality classifier, using the documents whose ``doc_id`` is in ``trusted`` as positive examples.

    All documents, including trusted ones, form the unlabelled set; no negative examples are needed. Duplicate rows
    count once, null text is treated as empty, and rows with a null id are unlabelled. If there are no trusted
    documents, the model scores everything 0.5.
    """
    features_udf = make_text_udf(_extract_feature_lists, "features array<float>")
    trusted_ids_df = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    features_df = select_with_document_key(
        documents, features_udf(col("text"))["features"].alias("features")
    ).dropDuplicates(list(DOCUMENT_KEY))
    with staging(documents.sparkSession) as materialize:
        features_df = materialize(
            features_df.join(trusted_ids_df, "doc_id", "left").fillna(
                {"trusted": False}
            )
        )
        n_rows, n_trusted = features_df.agg(count("*"), count_if("trusted")).first()
        if not n_trusted:
            return QualityModel(np.zeros(NUM_FEATURES), 0.0, 0.5)
        positives = _sample_features(
            features_df.filter("trusted"), n_trusted, max_examples, seed=1
        )
        unlabelled = _sample_features(features_df, n_rows, max_examples, seed=2)
        ranker = fit_ranker(positives, unlabelled)
        prior = estimate_prior(*_compute_score_histograms(features_df, ranker))
    return minimise_risk(positives, unlabelled, prior, ranker)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column. The score depends only on the text, so ids may be null or duplicated."""
    return documents.withColumn("score", model.score(col("text")))


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text: character class frequencies, word statistics and repetition rates."""
    words = TokenizedTexts.of(texts)
    lengths = words.ends - words.starts
    features = np.zeros((len(texts), NUM_FEATURES))
    for row, text, start, end in zip(
        features, texts, words.first.tolist(), words.first[1:].tolist()
    ):
        if end > start:
            class_counts = (
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                @ _CHARACTER_CLASS_MASK
            )
            row[:-_NUM_WORD_FEATURES] = np.sqrt(class_counts / len(text))
            row[-_NUM_WORD_FEATURES:] = _extract_word_features(
                words.hashes[start:end], lengths[start:end]
            )
    return features


def _extract_word_features(hashes: np.ndarray, lengths: np.ndarray) -> list[float]:
    n_words = len(hashes)
    sorted_hashes = np.sort(hashes)
    frequencies = np.diff(
        np.flatnonzero(
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]])
        )
    )
    trigram_hashes = np.sort(
        hashes[:-2] * np.uint64(9) + hashes[1:-1] * np.uint64(3) + hashes[2:]
    )
    return [
        np.log(n_words),
        np.log(lengths.sum() / n_words),
        np.count_nonzero(lengths <= 3) / n_words,
        len(frequencies) / n_words,
        (frequencies.max() - 1) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / n_words,
    ]


def fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a positive-vs-unlabelled logistic regression. It ranks good above bad, but its scores stay near 0.5."""
    scaler = _FeatureScaler(unlabelled)
    x_positive = scaler.apply(positives)
    x_unlabelled = scaler.apply(unlabelled)
    theta = np.zeros(NUM_FEATURES + 1)
    optimizer = Adagrad(theta, rate=0.2, damping=1e-3)
    for _ in range(_STEPS):
        gradient = sigmoid(x_unlabelled @ theta) @ x_unlabelled / len(
            x_unlabelled
        ) - sigmoid(-x_positive @ theta) @ x_positive / len(x_positive)
        optimizer.step(gradient + _l2_penalty_gradient(theta, 0.02))
    return scaler.model(theta, prior=0.5)


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior from histograms of ranker scores, ordered from the lowest bin.

    Above a threshold that few negatives reach, the ratio of the unlabelled to the trusted tail fraction equals the
    prior. The threshold is chosen to minimise that ratio plus a confidence margin for sampling noise.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, unlabelled)
    )
    confidence_margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (trusted, unlabelled)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    best_bin = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99)
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, start: QualityModel
) -> QualityModel:
    """Minimise the non-negative PU risk under the sigmoid loss, with balanced class weights.

    Warm-starts from ``start``, shifting its intercept so that a ``prior`` fraction of unlabelled rows is positive.
    """
    scaler = _FeatureScaler(unlabelled)
    x_positive = scaler.apply(positives)
    x_unlabelled = scaler.apply(unlabelled)
    theta = scaler.parameters(start)
    theta[-1] -= np.quantile(x_unlabelled @ theta, 1 - prior)
    optimizer = Adagrad(theta, rate=0.2, damping=1e-3)
    for _ in range(_STEPS):
        positive_scores = sigmoid(x_positive @ theta)
        unlabelled_scores = sigmoid(x_unlabelled @ theta)
        positive_grad = (
            (positive_scores * (1 - positive_scores)) @ x_positive / len(x_positive)
        )
        unlabelled_grad = (
            (unlabelled_scores * (1 - unlabelled_scores))
            @ x_unlabelled
            / len(x_unlabelled)
        )
        gradient = _l2_penalty_gradient(theta, 0.002) - positive_grad
        if unlabelled_scores.mean() > prior * positive_scores.mean():
            gradient += (unlabelled_grad - prior * positive_grad) / (1 - prior)
        optimizer.step(gradient)
    return scaler.model(theta, prior)


def _l2_penalty_gradient(theta: np.ndarray, strength: float) -> np.ndarray:
    return strength * np.append(theta[:-1], 0.0)


class _FeatureScaler:
    """Standardise features, append an intercept column, and convert between scaled parameters and models."""

    def __init__(self, features: np.ndarray):
        self._mean = features.mean(axis=0)
        self._spread = features.std(axis=0) + 0.02

    def apply(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self._mean) / self._spread, np.ones(len(features))]
        )

    def model(self, theta: np.ndarray, prior: float) -> QualityModel:
        weights = theta[:-1] / self._spread
        return QualityModel(weights, float(theta[-1] - weights @ self._mean), prior)

    def parameters(self, model: QualityModel) -> np.ndarray:
        return np.append(model.weights * self._spread, model.margins(self._mean))


def _extract_feature_lists(texts: list[bytes]) -> dict[str, pa.Array]:
    return {
        "features": to_list_array(
            extract_text_features(texts).astype(np.float32).ravel(),
            np.full(len(texts), NUM_FEATURES),
        )
    }


def _sample_features(
    features_df: DataFrame, n_rows: int, limit: int, seed: int
) -> np.ndarray:
    sample = (
        bounded_sample(features_df, n_rows, limit, xxhash64(*DOCUMENT_KEY, lit(seed)))
        .select("features")
        .toArrow()
    )
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(np.float64)
    )


def _compute_score_histograms(
    features_df: DataFrame, ranker: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return histograms of ranker scores for the trusted documents and for all documents."""
    margin = (
        sum(
            col("features")[i] * weight
            for i, weight in enumerate(ranker.weights.tolist())
        )
        + ranker.intercept
    )
    score_bin = least(floor(_PRIOR_BINS / (1 + exp(-margin))), lit(_PRIOR_BINS - 1))
    counts = np.zeros((2, _PRIOR_BINS))
    for bin_index, n_trusted, n_total in (
        features_df.groupBy(score_bin).agg(count_if("trusted"), count("*")).collect()
    ):
        counts[:, bin_index] = n_trusted, n_total
    return counts[0], counts[1]
