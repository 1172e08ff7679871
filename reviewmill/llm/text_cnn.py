"""A convolutional text classifier (Kim, 2014) in NumPy: embeddings, filters of several widths, max pooling.

Each word is embedded by its own hash and the hash of its prefix, so unseen forms of a known word are also recognised.
Only hashes seen in training get an embedding row, so words never collide; all others are embedded as zeros.

Max pooling propagates the gradient to one position per filter, so a randomly initialised model would rarely find the
few discriminative words in a long text. Each hash therefore also has a fixed feature, ``evidence``: its log-count
ratio between positive and negative examples (Wang and Manning, 2012), computed leave-one-out during training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmill.llm.learning import Adagrad, sigmoid
from reviewmill.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts

_STEM_BYTES = 4
_BLOCK_WORDS = 2**14
_BATCH_SIZE = 16


@dataclass(frozen=True)
class CnnConfig:
    """Architecture and training hyperparameters."""

    dimensions: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 600
    seed: int = 0


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one (word hash, stem hash) row per word, and the row offset of each text."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TRANSLATION)
    return np.column_stack([words.hashes, words.stem_hashes(_STEM_BYTES)]), words.first


@dataclass(frozen=True)
class TextCnn:
    """Model parameters and forward pass.

    Row ``i`` of ``embeddings`` and ``evidence`` corresponds to ``hashes[i]``; the last row is for unknown hashes.
    Each row of ``filters`` is one flattened filter, zero-padded to the maximum filter width.
    """

    hashes: np.ndarray
    evidence: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of the positive class for each text."""
        hashes, offsets = hash_words(texts)
        rows = self.rows_of(hashes)
        inputs = self.inputs(rows, self.evidence.take(rows))
        pooled = [
            self.pool(inputs[start:end])[0]
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]
        return sigmoid(
            np.array(pooled, np.float64) @ self.output[:-1] + self.output[-1]
        )

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        rows = pc.index_in(pa.array(hashes.ravel()), pa.array(self.hashes)).fill_null(
            len(self.hashes)
        )
        return rows.to_numpy().reshape(-1, 2)

    def inputs(self, rows: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Build each word's input vector: its summed word and stem embeddings, followed by its two fixed features."""
        word_embeddings, stem_embeddings = (
            self.embeddings.take(column, axis=0) for column in rows.T
        )
        return np.hstack([word_embeddings + stem_embeddings, evidence])

    def pool(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation over a text, and the word position of that maximum."""
        width = self.filters.shape[1] // inputs.shape[1]
        pooled = np.zeros(len(self.filters), np.float32)
        max_positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(inputs), _BLOCK_WORDS):
            n_windows = min(_BLOCK_WORDS, len(inputs) - start)
            activations = (
                self.filters
                @ windows(
                    inputs[start : start + n_windows + width - 1], n_windows, width
                ).T
            )
            block_argmax = activations.argmax(axis=1)
            block_max = (
                activations[np.arange(len(block_argmax)), block_argmax]
                + self.filter_bias
            )
            pooled, max_positions = np.maximum(pooled, block_max), np.where(
                block_max > pooled, start + block_argmax, max_positions
            )
        return pooled, max_positions


def windows(inputs: np.ndarray, n_windows: int, width: int) -> np.ndarray:
    """Return the first ``n_windows`` sliding windows of ``width`` words as flat rows, zero-padded past the end."""
    padded = np.zeros((n_windows + width - 1, inputs.shape[1]), np.float32)
    padded[: len(inputs)] = inputs
    return np.ndarray(
        (n_windows, width * inputs.shape[1]), np.float32, padded, strides=padded.strides
    ).copy()


def train_cnn(
    examples: Sequence[np.ndarray], labels: np.ndarray, shape: CnnConfig = CnnConfig()
) -> TextCnn:
    """Train the network on texts encoded by ``hash_words``, using class-balanced batches.

    With fewer than two classes, return a constant model that predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(shape.seed)
    counts = _ClassCounts(examples, labels)
    model, filter_mask = _init_model(counts, shape, rng)
    if len(set(labels.tolist())) < 2:
        model.output[:] = 0
        model.output[-1] = np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5)
        )
        return model

    rows = np.split(
        model.rows_of(np.concatenate(examples)),
        np.cumsum([len(example) for example in examples])[:-1],
    )
    indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    dense_optimizers = [
        Adagrad(params, rate=0.1, damping=1e-2)
        for params in (model.filters, model.filter_bias, model.output)
    ]
    embedding_optimizer = Adagrad(model.embeddings, rate=0.03, damping=1e-2)
    for _ in range(max(shape.min_steps, shape.epochs * len(examples) // _BATCH_SIZE)):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in indices_by_class]
        )
        example_grads = [
            compute_gradients(
                model, rows[i], counts.evidence(labels[i])[rows[i]], labels[i]
            )
            for i in batch
        ]
        filter_grads, bias_grads, output_grads, embedding_rows, embedding_grads = zip(
            *example_grads
        )
        for optimizer, gradient in zip(
            dense_optimizers,
            (sum(filter_grads) * filter_mask, sum(bias_grads), sum(output_grads)),
        ):
            optimizer.step(gradient / _BATCH_SIZE)
        embedding_rows, inverse = np.unique(
            np.concatenate(embedding_rows), return_inverse=True
        )
        summed_grads = np.zeros((len(embedding_rows), shape.dimensions), np.float32)
        np.add.at(summed_grads, inverse, np.concatenate(embedding_grads))
        in_vocab = embedding_rows < len(model.hashes)
        embedding_optimizer.step(
            summed_grads[in_vocab] / _BATCH_SIZE, embedding_rows[in_vocab]
        )
    return model


def compute_gradients(
    model: TextCnn, rows: np.ndarray, evidence: np.ndarray, label: int
) -> tuple[np.ndarray, ...]:
    """Compute the log loss gradients for one example.

    Returns the filter, filter bias and output gradients, then the affected embedding rows and their gradients.
    """
    inputs = model.inputs(rows, evidence)
    pooled, max_positions = model.pool(inputs)
    error = sigmoid(pooled @ model.output[:-1] + model.output[-1]) - np.float32(label)
    activation_grads = error * model.output[:-1] * (pooled > 0)

    window_positions = np.minimum(
        max_positions[:, None] + np.arange(model.filters.shape[1] // inputs.shape[1]),
        len(inputs),
    )
    window_inputs = np.vstack([inputs, np.zeros((1, inputs.shape[1]), np.float32)])[
        window_positions
    ]
    window_rows = np.vstack([rows, np.full((1, 2), len(model.hashes))])[
        window_positions
    ]
    embedding_grads = (activation_grads[:, None] * model.filters).reshape(
        window_positions.size, -1
    )[:, : model.embeddings.shape[1]]
    return (
        activation_grads[:, None] * window_inputs.reshape(model.filters.shape),
        activation_grads,
        error * np.append(pooled, np.float32(1)),
        window_rows.ravel(),
        np.repeat(embedding_grads, 2, axis=0),
    )


class _ClassCounts:
    """Per-class document frequencies of the hashes that occur in more than one example."""

    def __init__(self, examples: Sequence[np.ndarray], labels: np.ndarray):
        unique_hashes = [
            np.empty(0, np.uint64),
            *(pc.unique(example.ravel()).to_numpy() for example in examples),
        ]
        is_positive = np.repeat(
            labels == 1, [len(hashes) for hashes in unique_hashes[1:]]
        )
        encoded = pa.array(np.concatenate(unique_hashes)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_hashes = len(encoded.dictionary)
        pos_counts, neg_counts = (
            np.bincount(codes[mask], minlength=n_hashes)
            for mask in (is_positive, ~is_positive)
        )
        vocab_indices = np.flatnonzero(pos_counts + neg_counts > 1)
        self.hashes = encoded.dictionary.to_numpy()[vocab_indices]

        class_ratio = (pos_counts.sum() + 1) / (neg_counts.sum() + 1)
        self._evidence = {}
        for held_out_label, (held_out_pos, held_out_neg) in {
            None: (0, 0),
            0: (0, 1),
            1: (1, 0),
        }.items():
            adjusted_counts = np.maximum(
                pos_counts[vocab_indices] - held_out_pos, 0
            ), np.maximum(neg_counts[vocab_indices] - held_out_neg, 0)
            log_ratio = np.log(
                (adjusted_counts[0] + 1) / (adjusted_counts[1] * class_ratio + 1)
            )
            self._evidence[held_out_label] = np.append(
                np.maximum(log_ratio, 0), 0
            ).astype(np.float32)

    def evidence(self, held_out_label: int | None = None) -> np.ndarray:
        """Return each hash's smoothed log-count ratio, clipped at 0, leaving out one example of ``held_out_label``."""
        return self._evidence[held_out_label]


def _init_model(
    counts: _ClassCounts, shape: CnnConfig, rng: np.random.Generator
) -> tuple[TextCnn, np.ndarray]:
    """Return a model initialised to rely on the fixed features, and a mask of each filter's trainable weights."""
    widths = np.repeat(shape.widths, shape.filters_per_width)
    filter_mask = np.repeat(
        np.arange(widths.max()) < widths[:, None], shape.dimensions + 2, axis=1
    ).astype(np.float32)
    filters = rng.normal(0, 0.2, (len(widths), widths.max(), shape.dimensions + 2))
    filters[:, 0, -2:] = rng.uniform(0, 1, (len(widths), 2))
    model = TextCnn(
        hashes=counts.hashes,
        evidence=counts.evidence(),
        embeddings=np.zeros((len(counts.hashes) + 1, shape.dimensions), np.float32),
        filters=filters.reshape(filter_mask.shape).astype(np.float32) * filter_mask,
        filter_bias=-rng.uniform(0, 1, len(widths)).astype(np.float32),
        output=np.append(np.full(len(widths), 0.1), -2).astype(np.float32),
    )
    return model, filter_mask
