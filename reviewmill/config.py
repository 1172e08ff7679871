"""Constants and parameters shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

SPLITS = ("train", "test")
LAYERS = ("bronze", "silver", "gold")

# Raw label values as uploaded. The classifier uses ``label - NEGATIVE_LABEL``, i.e. 0 and 1.
NEGATIVE_LABEL = 1
POSITIVE_LABEL = 2

# Length buckets in code points. Each bound is the inclusive lower bound of the next bucket.
LENGTH_BOUNDS = (100, 500, 1000)
LENGTH_NAMES = ("short", "medium", "long", "very_long")
LONG_REVIEW_LENGTH = 500

DEFAULT_MODEL_NAME = "sentiment"
DEFAULT_RUN_NAME = "tfidf_logreg_v1"
DEFAULT_NUM_FEATURES = 262144

# Cap the feature dimension, since a model stores several values per feature and is sent to every executor.
MAX_NUM_FEATURES = 2**22


def layer_table(layer: str, split: str) -> str:
    return f"{layer}_{split}"


@dataclass(frozen=True)
class TrainingParams:
    """Hyperparameters for one training run. The same object configures the fit and is logged with its metrics."""

    num_features: int = DEFAULT_NUM_FEATURES
    max_iter: int = 20
    reg_param: float = 0.01
    elastic_net: float = 0.0
    min_doc_freq: int = 5
