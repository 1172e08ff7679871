"""Simple, unoptimized Python and NumPy reference implementations of the jobs, used to verify Spark's results."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

NUM_FEATURES = 262144


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def stop_words(folder: str) -> frozenset[str]:
    return frozenset(row["word"] for row in table(folder, "stop_words"))


def clean(text: str) -> str:
    return re.sub(r"\s+", " ", re.sub(r"<[^>]+>", " ", text), flags=re.ASCII).strip(" ")


def silver(rows: Iterable[dict]) -> list[tuple[str, int]]:
    """Deduplicate the rows, drop null labels and blank reviews, and return (cleaned text, raw label) pairs."""
    pairs = {(row["review"], row["label"]) for row in rows}
    return sorted(
        (clean(text), label)
        for text, label in pairs
        if label is not None and (text or "").strip(" ")
    )


def labelled(rows: Iterable[dict]) -> list[tuple[str, int]]:
    return [(text, label - 1) for text, label in silver(rows) if label in (1, 2)]


def tokens(text: str) -> list[str]:
    parts = re.split(r"\s", text.lower(), flags=re.ASCII)
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def terms(text: str, stop_list: Collection[str]) -> list[str]:
    return [token for token in tokens(text) if token not in stop_list]


@cache
def slot(token: str, width: int = NUM_FEATURES) -> int:
    """Return the token's feature index: MurmurHash3 x86_32 with seed 42, modulo `width` (a power of two)."""
    mask, data, state = 0xFFFFFFFF, token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        word = int.from_bytes(block, "little") * 0xCC9E2D51 & mask
        state ^= ((word << 15 | word >> 17) & mask) * 0x1B873593 & mask
        if len(block) == 4:
            state = ((state << 13 | state >> 19) & mask) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    return (state ^ state >> 16) % width


def parse_csv_file(
    content: str | None,
) -> tuple[str, list[tuple[str | None, int | None]], int]:
    """Parse a correctly quoted CSV file and return its status, accepted records and rejected record count."""
    csv.field_size_limit(2**31 - 1)
    lines = [
        line
        for line in csv.reader(
            io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        )
        if line
    ]
    if not lines:
        return "empty", [], 0
    if sorted(lines[0]) != ["Label", "Review"]:
        return "bad_header", [], 0
    accepted = []
    for record in (dict(zip(lines[0], line)) for line in lines[1:] if len(line) == 2):
        label = record["Label"]
        if not label or (
            re.fullmatch(r"-?[0-9]+", label) and -(2**63) <= int(label) < 2**63
        ):
            accepted.append((record["Review"] or None, int(label) if label else None))
    return "ok", accepted, len(lines) - 1 - len(accepted)


def parse_request_texts(body: str | None) -> list[str | None] | None:
    try:
        request = json.loads(body or "")
    except ValueError:
        return None
    records = request.get("dataframe_records") if isinstance(request, dict) else None
    if not isinstance(records, list):
        return None
    return [
        record.get("Review") if isinstance(record, dict) else None for record in records
    ]


def sigmoid(margin: float | np.ndarray) -> float | np.ndarray:
    return (1 + np.tanh(np.asarray(margin) / 2)) / 2


def quality(
    labels: Sequence[int], margins: Sequence[float]
) -> tuple[float, float, float]:
    """Return accuracy, weighted F1 and ROC AUC. The AUC is computed over all positive-negative pairs."""
    y_true = np.array(labels)
    scores = np.array(margins)
    y_pred = (scores > 0).astype(int)
    class_masks = [(y_true == label, y_pred == label) for label in set(labels)]
    f1 = sum(
        actual.mean()
        * 2
        * (actual & predicted).sum()
        / (actual.sum() + predicted.sum())
        for actual, predicted in class_masks
    )
    concordance = (
        np.sign(scores[y_true == 1][:, None] - scores[y_true == 0][None, :]) + 1
    ) / 2
    return (
        (y_true == y_pred).mean(),
        f1,
        concordance.mean() if concordance.size else math.nan,
    )


@dataclass
class LinearModel:
    """A linear model with one weight per hashed feature slot."""

    weights: dict[int, float]
    intercept: float
    stop: Collection[str]
    width: int = NUM_FEATURES

    def margin(self, text: str) -> float:
        return self.intercept + sum(
            self.weights.get(slot(term, self.width), 0.0)
            for term in terms(text, self.stop)
        )

    def quality(self, rows: Sequence[tuple[str, int]]) -> tuple[float, float, float]:
        return quality(
            [label for _, label in rows], [self.margin(text) for text, _ in rows]
        )


def model_in_service(folder: str) -> LinearModel:
    latest = max(table(folder, "model_versions"), key=lambda row: row["model_version"])
    rows = [
        row
        for row in table(folder, "model_weights")
        if row["model_version"] == latest["model_version"]
    ]
    weights = {row["slot"]: row["idf"] * row["coefficient"] for row in rows}
    return LinearModel(weights, latest["intercept"], stop_words(folder))


class LogisticRegressionProblem:
    """Regularized logistic regression on TF-IDF features, solved to convergence by accelerated proximal gradient descent."""

    def __init__(
        self,
        rows: Sequence[tuple[str, int]],
        stop_list: Collection[str],
        width: int = NUM_FEATURES,
    ):
        self.stop = stop_list
        self.width = width
        self.n = len(rows)
        self.labels = np.array([label for _, label in rows], float)
        term_counts = [
            Counter(slot(term, width) for term in terms(text, stop_list))
            for text, _ in rows
        ]
        doc_freq = Counter(slot_id for row in term_counts for slot_id in row)
        self.idf = {
            slot_id: math.log((self.n + 1) / (n + 1))
            for slot_id, n in sorted(doc_freq.items())
            if n >= 5
        }
        column_by_slot = {slot_id: index for index, slot_id in enumerate(self.idf)}
        entries = [
            (index, column_by_slot[slot_id], count * self.idf[slot_id])
            for index, row in enumerate(term_counts)
            for slot_id, count in row.items()
            if slot_id in column_by_slot
        ]
        self._row, self._column, self._value = map(np.array, zip(*entries))
        self._mean = self._per_feature(self._value) / self.n
        variance = (self._per_feature(self._value**2) - self.n * self._mean**2) / (
            self.n - 1
        )
        self.deviation = np.sqrt(np.where(variance > 1e-12, variance, 0))

    def objective(
        self,
        coefficients: dict[int, float],
        intercept: float,
        l1: float = 0.0,
        l2: float = 0.01,
    ) -> float:
        beta = np.array([coefficients.get(slot_id, 0.0) for slot_id in self.idf])
        margins = self._margins(beta) + intercept
        scaled_beta = beta * self.deviation
        loss = np.mean(np.logaddexp(0, margins) - self.labels * margins)
        return loss + l1 * np.abs(scaled_beta).sum() + l2 / 2 * (scaled_beta**2).sum()

    def solve(
        self, l1: float = 0.0, l2: float = 0.01
    ) -> tuple[dict[int, float], float]:
        """Minimize the objective and return the coefficients by slot and the intercept."""
        scale = np.divide(
            1, self.deviation, out=np.zeros(len(self.idf)), where=self.deviation > 0
        )

        def compute_margins(params: np.ndarray) -> np.ndarray:
            beta = params[:-1] * scale
            return self._margins(beta) - self._mean @ beta + params[-1]

        def compute_gradient(residuals: np.ndarray) -> np.ndarray:
            feature_grad = (
                self._per_feature(self._value * residuals[self._row])
                - self._mean * residuals.sum()
            )
            return np.append(feature_grad * scale, residuals.sum()) / self.n

        eigenvector = np.ones(len(scale) + 1)
        for _ in range(30):
            eigenvector = compute_gradient(
                compute_margins(eigenvector / np.linalg.norm(eigenvector))
            )
        step_size = 1 / (0.3 * np.linalg.norm(eigenvector) + l2)
        momentum = (1 - math.sqrt(l2 * step_size)) / (1 + math.sqrt(l2 * step_size))

        params = lookahead = np.zeros(len(scale) + 1)
        for _ in range(5000):
            updated = lookahead - step_size * compute_gradient(
                sigmoid(compute_margins(lookahead)) - self.labels
            )
            updated[:-1] = (
                np.sign(updated[:-1])
                * np.maximum(np.abs(updated[:-1]) - step_size * l1, 0)
                / (1 + step_size * l2)
            )
            if np.linalg.norm(updated - lookahead) < 1e-7 * step_size:
                beta = updated[:-1] * scale
                return dict(zip(self.idf, beta)), updated[-1] - self._mean @ beta
            params, lookahead = updated, updated + momentum * (updated - params)
        raise AssertionError("the descent did not converge")

    def best_model(self, l2: float = 0.01) -> LinearModel:
        coefficients, intercept = self.solve(l2=l2)
        weights = {
            slot_id: self.idf[slot_id] * coefficients[slot_id] for slot_id in self.idf
        }
        return LinearModel(weights, intercept, self.stop, self.width)

    def best_class_models(self, l2: float = 0.01) -> dict[int, LinearModel]:
        """Minimize the multinomial loss and return a linear model for each observed label."""
        classes = np.unique(self.labels)
        scale = np.divide(
            1, self.deviation, out=np.zeros(len(self.idf)), where=self.deviation > 0
        )

        def compute_margins(params: np.ndarray) -> np.ndarray:
            return (
                np.array(
                    [
                        self._margins(beta) - self._mean @ beta
                        for beta in params[:, :-1] * scale
                    ]
                )
                + params[:, -1:]
            )

        def compute_gradient(residuals: np.ndarray) -> np.ndarray:
            feature_grads = [
                self._per_feature(self._value * residual[self._row])
                - self._mean * residual.sum()
                for residual in residuals
            ]
            return (
                np.column_stack(
                    [np.array(feature_grads) * scale, residuals.sum(axis=1)]
                )
                / self.n
            )

        eigenvector = np.ones((1, len(scale) + 1))
        for _ in range(30):
            eigenvector = compute_gradient(
                compute_margins(eigenvector / np.linalg.norm(eigenvector))
            )
        step_size = 1 / (0.55 * np.linalg.norm(eigenvector) + l2)
        momentum = (1 - math.sqrt(l2 * step_size)) / (1 + math.sqrt(l2 * step_size))

        params = lookahead = np.zeros((len(classes), len(scale) + 1))
        for _ in range(5000):
            logits = compute_margins(lookahead)
            probabilities = np.exp(logits - np.logaddexp.reduce(logits))
            updated = lookahead - step_size * compute_gradient(
                probabilities - (self.labels == classes[:, None])
            )
            updated[:, :-1] /= 1 + step_size * l2
            if np.linalg.norm(updated - lookahead) < 1e-5 * step_size:
                betas, idf = updated[:, :-1] * scale, np.array(list(self.idf.values()))
                return {
                    int(label): LinearModel(
                        dict(zip(self.idf, idf * beta)),
                        bias - self._mean @ beta,
                        self.stop,
                        self.width,
                    )
                    for label, beta, bias in zip(classes, betas, updated[:, -1])
                }
            params, lookahead = updated, updated + momentum * (updated - params)
        raise AssertionError("the descent did not converge")

    def _margins(self, beta: np.ndarray) -> np.ndarray:
        return np.bincount(self._row, self._value * beta[self._column], self.n)

    def _per_feature(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._column, values, len(self.idf))
