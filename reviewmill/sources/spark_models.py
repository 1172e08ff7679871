"""Export a registered model in Spark's native ML format, for jobs that do not have this library installed."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import HashingTF, IDFModel, StopWordsRemover, Tokenizer
from pyspark.ml.linalg import Matrices, Matrix, Vector, Vectors
from pyspark.sql import SparkSession

from reviewmill.operators.classifier import SentimentModel
from reviewmill.operators.multiclass import MulticlassModel
from reviewmill.sources.registry import ModelVersion
from reviewmill.sources.storage import join


def to_pipeline(
    spark: SparkSession,
    model: SentimentModel | MulticlassModel,
    text_col: str = "review",
) -> PipelineModel:
    """Convert a model to a pipeline of built-in MLlib stages, the inverse of ``SentimentModel.from_pipeline``.

    A binary model's margin is the second element of ``rawPrediction``. MLlib's tokenizer fails on null text.
    """
    sc = spark.sparkContext
    jvm = spark._jvm.org.apache.spark
    num_features = model.featurizer.num_features

    def to_java_vector(values: np.ndarray) -> object:
        return _py2java(
            sc, Vectors.sparse(num_features, model.slots.tolist(), values.tolist())
        )

    # PySpark cannot construct IDF or logistic regression models from weights, so build them in the JVM.
    empty_doc_freq = sc._gateway.new_array(spark._jvm.long, 0)
    java_idf = jvm.mllib.feature.IDFModel(
        jvm.mllib.linalg.Vectors.fromML(to_java_vector(model.idf)).toDense(),
        empty_doc_freq,
        0,
    )
    idf_model = IDFModel(jvm.ml.feature.IDFModel("idf", java_idf))
    if isinstance(model, MulticlassModel):
        classifier_args = (
            *(_py2java(sc, weights) for weights in _get_multiclass_weights(model)),
            len(model.classes),
            True,
        )
    else:
        classifier_args = to_java_vector(model.coefficients), float(model.intercept)
    classifier = LogisticRegressionModel(
        jvm.ml.classification.LogisticRegressionModel("logistic", *classifier_args)
    )
    stop_words = list(model.featurizer.stop_words)
    return PipelineModel(
        [
            Tokenizer(inputCol=text_col, outputCol="tokens"),
            StopWordsRemover(
                inputCol="tokens",
                outputCol="terms",
                stopWords=stop_words,
                caseSensitive=True,
            ),
            HashingTF(
                inputCol="terms", outputCol="term_counts", numFeatures=num_features
            ),
            idf_model.setInputCol("term_counts").setOutputCol("features"),
            classifier,
        ]
    )


def export_model(
    spark: SparkSession,
    version: ModelVersion,
    root: str,
    name: str,
    text_col: str = "review",
) -> str:
    """Save a version to ``<root>/<name>/<number>`` for ``PipelineModel.load`` and return that path.

    Versions are immutable, so this fails rather than overwriting an existing export.
    """
    path = join(root, name, str(version.number))
    to_pipeline(spark, version.model, text_col).save(path)
    return path


def _get_multiclass_weights(model: MulticlassModel) -> tuple[Matrix, Vector]:
    num_classes = len(model.classes)
    num_features = model.featurizer.num_features
    if model.classes != tuple(range(max(num_classes, 2))):
        raise ValueError(
            f"MLlib numbers two or more classes from 0 without gaps, but the model has {model.classes}"
        )
    col_ptrs = num_classes * np.searchsorted(model.slots, np.arange(num_features + 1))
    row_indices = np.tile(np.arange(num_classes), len(model.slots))
    coefficient_matrix = Matrices.sparse(
        num_classes, num_features, col_ptrs, row_indices, model.coefficients.ravel("F")
    )
    return coefficient_matrix, Vectors.dense(model.intercepts)
