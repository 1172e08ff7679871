"""The review classifier as a single MLlib stage, from raw text to prediction.

Like a built-in classifier, it supports ``Pipeline``, ``CrossValidator``, ``TrainValidationSplit``, MLlib's evaluators,
and persistence with ``save`` and ``load``. The IDF is fitted inside the stage, so validation folds never leak
into it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from reviewmill.config import TrainingParams
from reviewmill.functions.measures import sigmoid
from reviewmill.operators.classifier import (
    SentimentModel,
    check_binary_labels,
    predicted_class,
    train_classifiers,
    add_margin_columns,
)
from reviewmill.operators.features import Featurizer, english_stop_words
from reviewmill.sources.storage import join

# Maps each ``TrainingParams`` field to its MLlib param name.
PARAM_NAMES = {
    "num_features": "numFeatures",
    "max_iter": "maxIter",
    "reg_param": "regParam",
    "elastic_net": "elasticNetParam",
    "min_doc_freq": "minDocFreq",
}

_WEIGHTS_DIR = "weights"


class _ReviewParams(
    shared.HasInputCol,
    shared.HasLabelCol,
    shared.HasRawPredictionCol,
    shared.HasProbabilityCol,
    shared.HasPredictionCol,
    shared.HasNumFeatures,
    shared.HasMaxIter,
    shared.HasRegParam,
    shared.HasElasticNetParam,
):
    minDocFreq = Param(
        Params._dummy(),
        "minDocFreq",
        "rows that a slot needs to get a weight",
        TypeConverters.toInt,
    )
    stopWords = Param(
        Params._dummy(),
        "stopWords",
        "lower-case tokens to leave out",
        TypeConverters.toListString,
    )

    def __init__(self) -> None:
        super().__init__()
        defaults = {
            name: getattr(TrainingParams, field) for field, name in PARAM_NAMES.items()
        }
        self._setDefault(
            inputCol="review",
            labelCol="label_idx",
            stopWords=english_stop_words(),
            **defaults,
        )

    def training_params(self) -> TrainingParams:
        return TrainingParams(
            **{field: self.getOrDefault(name) for field, name in PARAM_NAMES.items()}
        )

    def featurizer(self) -> Featurizer:
        return Featurizer(self.getOrDefault(self.stopWords), self.getNumFeatures())


class ReviewClassifier(
    Estimator,
    _ReviewParams,
    shared.HasParallelism,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that fits hashed TF-IDF features and a logistic regression on a text column and 0/1 labels.

    Parameters use their MLlib names, as in ``ReviewClassifier(inputCol="text", regParam=0.1)``.
    ``parallelism`` is the number of concurrent fits during tuning; the Spark driver holds a solver for each.
    """

    def __init__(self, **params: Any):
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params: Any) -> ReviewClassifier:
        return self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, ReviewClassifierModel]]:
        """Fit one model per param map. Maps that differ only in regularization or iterations share hashed features."""
        estimators = [self.copy(param_map) for param_map in paramMaps]
        models = {}
        indexes_by_input = defaultdict(list)
        for index, estimator in enumerate(estimators):
            indexes_by_input[
                estimator.getInputCol(), estimator.getLabelCol(), estimator.featurizer()
            ].append(index)
        for (text_col, label_col, featurizer), indexes in indexes_by_input.items():
            labelled_df = dataset.select(
                col(text_col).alias("review"), col(label_col).alias("label_idx")
            )
            check_binary_labels(labelled_df)
            param_grid = [estimators[index].training_params() for index in indexes]
            for index, fit in zip(
                indexes,
                train_classifiers(
                    labelled_df, param_grid, featurizer, self.getParallelism()
                ),
            ):
                models[index] = estimators[index]._copyValues(
                    ReviewClassifierModel(fit.model)._resetUid(self.uid)
                )
        return iter(sorted(models.items()))

    def _fit(self, dataset: DataFrame) -> ReviewClassifierModel:
        return next(self.fitMultiple(dataset, [{}]))[1]


class ReviewClassifierModel(Model, _ReviewParams, MLReadable, MLWritable):
    """Model that adds raw prediction, probability and prediction columns, like MLlib's logistic regression.

    All three are null when the text is null. The input may be a streaming DataFrame. ``model`` is the underlying
    ``SentimentModel``, which can be passed to a model registry.
    """

    def __init__(self, model: SentimentModel | None = None):
        super().__init__()
        self.model = model

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = col(self.uid)

        def to_class_vector(negative: Column, positive: Column) -> Column:
            return when(margin.isNotNull(), array_to_vector(array(negative, positive)))

        output_cols = {
            self.getRawPredictionCol(): to_class_vector(-margin, margin),
            self.getProbabilityCol(): to_class_vector(
                sigmoid(-margin), sigmoid(margin)
            ),
            self.getPredictionCol(): predicted_class(margin),
        }
        if conflicting_cols := sorted(set(output_cols) & set(dataset.columns)):
            raise ValueError(f"the table already has {', '.join(conflicting_cols)}")
        scored_df = add_margin_columns(
            dataset, {self.uid: self.model}, self.getInputCol(), in_bulk=True
        )
        return scored_df.withColumns(output_cols).drop(self.uid)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.model.coefficient_table(self.sparkSession).coalesce(
            1
        ).write.parquet(join(path, _WEIGHTS_DIR))
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ReviewClassifierModel:
        stage = super().load(path)
        weights_df = self.sparkSession.read.parquet(join(path, _WEIGHTS_DIR))
        stage.model = SentimentModel.from_coefficient_table(
            weights_df, stage.featurizer()
        )
        return stage
