"""Multinomial logistic regression for classifying reviews into any number of classes, such as star ratings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    exp,
    explode,
    get,
    lit,
    transform,
    when,
)

from reviewmill.config import MAX_NUM_FEATURES, TrainingParams
from reviewmill.operators.classifier import (
    LabelError,
    SentimentModel,
    training_set,
    add_margin_columns,
)
from reviewmill.operators.features import Featurizer

MAX_CLASSES = 64


@dataclass(frozen=True, eq=False)
class MulticlassModel:
    """A featurizer, an IDF weight per hash slot, and coefficients and an intercept per class.

    ``slots`` and ``classes`` are sorted ascending. ``coefficients`` has a row per class and a column per slot.
    """

    featurizer: Featurizer
    classes: tuple[int, ...]
    slots: np.ndarray
    idf: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    def per_class(self) -> dict[int, SentimentModel]:
        """Map each class to the linear model that computes its margin."""
        return {
            label_idx: SentimentModel(
                self.featurizer, self.slots, self.idf, coefficients, float(intercept)
            )
            for label_idx, coefficients, intercept in zip(
                self.classes, self.coefficients, self.intercepts
            )
        }

    def predict(self, df: DataFrame, text: str = "review") -> DataFrame:
        """Add the most likely class as ``prediction``, its ``margin`` and ``probability``, and all ``probabilities``.

        Ties resolve to the lowest class, and null text yields nulls. Each text is hashed once for all classes and there
        is no shuffle, so ``df`` may be a streaming DataFrame.
        """
        models = {
            f"_margin_{position}": model
            for position, model in enumerate(self.per_class().values())
        }
        # Wrap the margins in a generator so they are computed only once, regardless of downstream filters.
        margins = explode(array(when(col(text).isNotNull(), array(*models)))).alias(
            "_margins"
        )
        scored = (
            add_margin_columns(df, models, text)
            .select("*", margins)
            .withColumn("margin", array_max("_margins"))
        )

        # Numerically stable softmax: subtract the maximum margin so the exponentials cannot overflow.
        exp_margins = transform("_margins", lambda margin: exp(margin - col("margin")))
        scored = scored.withColumn(
            "probability", 1 / aggregate(exp_margins, lit(0.0), lambda acc, x: acc + x)
        )
        top_class = get(
            lit(list(self.classes)),
            array_position("_margins", col("margin")).cast("int") - 1,
        )
        output_columns = {
            "prediction": top_class.cast("double"),
            "probabilities": transform(exp_margins, lambda x: x * col("probability")),
        }
        return scored.withColumns(output_columns).drop("_margins", *models)


@dataclass(frozen=True)
class MulticlassFitResult:
    """A trained model with its training parameters and the number of training rows per class."""

    model: MulticlassModel
    params: TrainingParams
    class_sizes: Mapping[int, int]

    @property
    def n_train(self) -> int:
        return sum(self.class_sizes.values())


def train_multiclass(
    labelled: DataFrame,
    params: TrainingParams = TrainingParams(),
    featurizer: Featurizer | None = None,
) -> MulticlassFitResult:
    """Fit features and classifier on ``review, label_idx`` rows. Classes are the distinct labels, gaps allowed.

    Training minimizes mean log-loss plus the regularization penalty on the standardized coefficients of all classes.
    With a single class the model always predicts that class; with empty input it predicts class 0.
    """
    featurizer = (featurizer or Featurizer()).with_width(params.num_features)
    with training_set(labelled, featurizer, params.min_doc_freq) as training_data:
        class_sizes = _count_rows_per_class(
            training_data.vectors,
            min(MAX_CLASSES, MAX_NUM_FEATURES // params.num_features),
        )
        classes = list(class_sizes) or [0]
        slots = training_data.idf.slots
        coefficients, intercepts = np.zeros((1, len(slots))), np.zeros(1)
        if len(classes) > 1:
            lr_model = training_data.solve(
                params,
                "multinomial",
                array_position(lit(classes), col("label_idx")) - 1,
            )
            coefficients = lr_model.coefficientMatrix.toArray()[:, : len(slots)]
            intercepts = lr_model.interceptVector.toArray()
        model = MulticlassModel(
            featurizer,
            tuple(classes),
            slots,
            training_data.idf.values,
            coefficients,
            intercepts,
        )
        return MulticlassFitResult(model, params, class_sizes)


def _count_rows_per_class(labelled: DataFrame, max_classes: int) -> dict[int, int]:
    """Count rows per class, rejecting null labels. Classes are capped as each task holds a classes x slots gradient."""
    class_sizes = dict(
        labelled.groupBy("label_idx").count().orderBy("label_idx").take(max_classes + 1)
    )
    if None in class_sizes:
        raise LabelError(f"{class_sizes[None]} training rows have no class")
    if len(class_sizes) > max_classes:
        raise LabelError(f"a model of this width takes at most {max_classes} classes")
    return class_sizes
