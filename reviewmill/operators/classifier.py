"""The sentiment classifier: logistic regression on hashed TF-IDF features."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from threading import BoundedSemaphore

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDFModel, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from reviewmill.config import TrainingParams
from reviewmill.functions.measures import sigmoid, total
from reviewmill.functions.slots import (
    SLOT_BYTES,
    slot_counts,
    weighted_count_sum,
    weighted_counts,
)
from reviewmill.functions.vectors import value_sum
from reviewmill.operators.features import Featurizer, SlotWeights, fit_idf
from reviewmill.operators.joint_fit import fit_jointly
from reviewmill.runtime import log, run_concurrently, session_settings
from reviewmill.sources.storage import scratch_table

# All models scored in one pass are serialized with each task, so jobs process them in batches of this size.
MODELS_PER_PASS = 16

INTERCEPT_SLOT = -1

# The MLlib pipeline stages equivalent to a ``SentimentModel``.
PIPELINE_STAGES = (
    Tokenizer,
    StopWordsRemover,
    HashingTF,
    IDFModel,
    LogisticRegressionModel,
)

# Each task returns a dense gradient on every solver iteration. Give tasks enough work to amortize that cost,
# and limit the number of gradients each reducer has to merge.
MIN_ENTRIES_PER_TASK_AND_SLOT = 2
GRADIENTS_PER_REDUCER = 64

# Each solver task caches its input split, at up to three times the on-disk size, and reads it on every iteration.
# Writing uncompressed, small row groups bounds the number of tokens per split regardless of the text content.
SOLVER_SPLIT_BYTES = 16 * 2**20
ROW_GROUPS_PER_SPLIT = 8

# Each concurrent fit caches its own scaled copy of the feature vectors.
MAX_CONCURRENT_FITS = 3

# Limit on the total weights of jointly fitted models, which are held in every task and in the solver's history.
MAX_WEIGHTS_PER_PASS = 2**20


class LabelError(ValueError):
    """Raised when the training data contains unsupported labels."""


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A featurizer plus an IDF weight and a coefficient for each of ``slots``, sorted in ascending order.

    A text's margin is the intercept plus the sum of ``idf * coefficient`` over its tokens' slots. The model
    does not clean its input; apply ``normalize_text`` first to match the preprocessing used in training.
    """

    featurizer: Featurizer
    slots: np.ndarray
    idf: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel) -> SentimentModel:
        """Convert a fitted MLlib pipeline of ``PIPELINE_STAGES`` into a model that can be registered and served."""
        if tuple(map(type, pipeline.stages)) != PIPELINE_STAGES:
            raise ValueError(
                f"the stages must be {', '.join(stage.__name__ for stage in PIPELINE_STAGES)}"
            )
        _, remover, hashing_tf, idf_model, classifier = pipeline.stages
        if (
            hashing_tf.getBinary()
            or classifier.numClasses != 2
            or classifier.getThreshold() != 0.5
        ):
            raise ValueError(
                "the pipeline must count terms, and decide between two classes at a threshold of 0.5"
            )
        stop_words = remover.getStopWords()
        if not remover.getCaseSensitive():
            stop_words = [word.lower() for word in stop_words]
        idf = idf_model.idf.toArray()
        slots = np.flatnonzero(idf)
        featurizer = Featurizer(stop_words, hashing_tf.getNumFeatures())
        return cls(
            featurizer,
            slots,
            idf[slots],
            classifier.coefficients.toArray()[slots],
            classifier.intercept,
        )

    @classmethod
    def from_coefficient_table(
        cls, table: DataFrame, featurizer: Featurizer
    ) -> SentimentModel:
        """Rebuild a model from the output of ``coefficient_table``."""
        arrow_table = table.toArrow().sort_by("slot")
        arrays = (
            arrow_table[name][1:].to_numpy() for name in ("slot", "idf", "coefficient")
        )
        return cls(featurizer, *arrays, arrow_table["coefficient"][0].as_py())

    @property
    def token_weights(self) -> SlotWeights:
        """The per-slot contribution of one token occurrence to the margin."""
        return SlotWeights(
            self.featurizer.num_features, self.slots, self.idf * self.coefficients
        )

    def predict(self, df: DataFrame, text: str = "review") -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` columns, all null when the text is null.

        Scoring is stateless and needs no shuffle, so ``df`` may be a streaming DataFrame.
        """
        return predict_per_model(df, {0: self}, text).drop("model_version")

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``slot, idf, coefficient``, with the intercept stored under slot -1."""
        columns = {
            "slot": pa.array([INTERCEPT_SLOT, *self.slots.tolist()], pa.int32()),
            "idf": pa.array([None, *self.idf.tolist()], pa.float64()),
            "coefficient": pa.array(
                [self.intercept, *self.coefficients.tolist()], pa.float64()
            ),
        }
        return spark.createDataFrame(pa.table(columns))


def predicted_class(margin: Column) -> Column:
    """Return 1.0 for a positive margin and 0.0 otherwise."""
    return (margin > 0).cast("double")


def add_margin_columns(
    df: DataFrame,
    models: Mapping[str, SentimentModel],
    text: str = "review",
    in_bulk: bool = False,
) -> DataFrame:
    """Add one margin column per model, named by its key. Texts are hashed once per distinct featurizer.

    ``in_bulk`` computes the same margins in Python workers, which add startup overhead but cost far less per row.
    """
    if not all(isinstance(model, SentimentModel) for model in models.values()):
        raise TypeError("only a model of two classes has a single margin")
    featurizers = dict.fromkeys(model.featurizer for model in models.values())
    count_cols = {
        featurizer: f"_counts_{index}" for index, featurizer in enumerate(featurizers)
    }
    for featurizer, count_col in count_cols.items():
        if in_bulk:
            df = df.withColumn(count_col, featurizer.packed_slots(col(text)))
        else:
            df = featurizer.count_terms(df, text, count_col)
    for name, model in models.items():
        weights = model.token_weights
        count_col = count_cols[model.featurizer]
        if in_bulk:
            dot_product = weighted_count_sum(
                col(count_col), weights.num_features, weights.slots, weights.values
            )
        else:
            df = weights.scale(df, count_col, "_weighted")
            dot_product = value_sum(col("_weighted"))
        df = df.withColumn(
            name, when(col(text).isNotNull(), dot_product + model.intercept)
        ).drop("_weighted")
    return df.drop(*count_cols.values())


def predict_per_model(
    df: DataFrame, models: Mapping[int, SentimentModel], text: str = "review"
) -> DataFrame:
    """Return each row once per model, with ``model_version``, ``margin``, ``probability`` and ``prediction``."""
    margin_cols = {version: f"_margin_{index}" for index, version in enumerate(models)}
    scored_df = add_margin_columns(
        df, {margin_cols[version]: model for version, model in models.items()}, text
    )
    score_structs = [
        struct(
            lit(version).cast("bigint").alias("model_version"),
            col(margin_col).alias("margin"),
        )
        for version, margin_col in margin_cols.items()
    ]
    # Emitting margins from a generator ensures each is computed only once. A downstream filter on a plain column
    # would be pushed below the projections and would tokenize and hash each text again.
    margins_df = scored_df.select("*", inline(array(*score_structs))).drop(
        *margin_cols.values()
    )
    margin = col("margin")
    return margins_df.withColumns(
        {"probability": sigmoid(margin), "prediction": predicted_class(margin)}
    )


@dataclass(frozen=True)
class Fit:
    """A trained model with its parameters and training summary."""

    model: SentimentModel
    params: TrainingParams
    n_train: int
    objective_history: Sequence[float]


@dataclass(frozen=True)
class TrainingSet:
    """Labelled TF-IDF vectors that can be reused across fits. Created by ``training_set``.

    Vectors have one dimension per slot in ``idf``; slots without a weight are omitted because no fit can use them.
    ``stored`` holds the same rows as ``label_idx`` and packed ``slots`` columns.
    """

    stored: DataFrame
    vectors: DataFrame
    featurizer: Featurizer
    idf: SlotWeights
    min_doc_freq: int
    n_rows: int
    n_positive: int
    n_entries: int

    def fit(self, params: TrainingParams) -> Fit:
        """Minimize mean log-loss plus the penalty on standardized coefficients, using MLlib's solver."""
        self._check_features(params)
        if not 0 < self.n_positive < self.n_rows:
            return self._constant_fit(params)
        lr_model = self.solve(params, "binomial", col("label_idx"))
        model = self._model(
            lr_model.coefficients.toArray()[: len(self.idf.slots)], lr_model.intercept
        )
        return Fit(model, params, self.n_rows, lr_model.summary.objectiveHistory)

    def fit_together(self, param_grid: Sequence[TrainingParams]) -> list[Fit]:
        """Fit several L2-only parameter sets in shared passes over the data, with the same results as ``fit``."""
        for params in param_grid:
            self._check_features(params)
            if not _can_share_passes(params):
                raise ValueError(
                    "only settings with an L2 penalty alone can be fitted together"
                )
        if not 0 < self.n_positive < self.n_rows:
            return list(map(self._constant_fit, param_grid))
        train_df = self.stored.coalesce(self._worthwhile_tasks())
        solutions = fit_jointly(
            train_df, self.idf, self.n_rows, self.n_positive, param_grid
        )
        return [
            Fit(self._model(coefficients, intercept), params, self.n_rows, history)
            for params, (coefficients, intercept, history) in zip(param_grid, solutions)
        ]

    def solve(
        self, params: TrainingParams, family: str, label: Column
    ) -> LogisticRegressionModel:
        """Fit MLlib's logistic regression on the vectors, using ``label`` as the zero-based class index."""
        train_df = self.vectors.withColumn("label_idx", label).coalesce(
            self._worthwhile_tasks()
        )
        with session_settings(
            train_df.sparkSession,
            {"spark.sql.files.maxPartitionBytes": str(SOLVER_SPLIT_BYTES)},
        ):
            estimator = LogisticRegression(
                labelCol="label_idx",
                family=family,
                maxIter=params.max_iter,
                regParam=params.reg_param,
                elasticNetParam=params.elastic_net,
                aggregationDepth=_tree_reduce_depth(train_df.rdd.getNumPartitions()),
            )
            return estimator.fit(train_df)

    def _check_features(self, params: TrainingParams) -> None:
        if (params.num_features, params.min_doc_freq) != (
            self.featurizer.num_features,
            self.min_doc_freq,
        ):
            raise ValueError(
                "the parameters ask for other features than this training set holds"
            )

    def _worthwhile_tasks(self) -> int:
        return max(
            math.ceil(
                self.n_entries
                / (MIN_ENTRIES_PER_TASK_AND_SLOT * self.featurizer.num_features)
            ),
            1,
        )

    def _constant_fit(self, params: TrainingParams) -> Fit:
        """Fit a constant model from the smoothed class prior, as the loss has no minimum when a class is missing."""
        log.warning(
            "%d of %d training rows are positive; the model will be constant",
            self.n_positive,
            self.n_rows,
        )
        intercept = math.log(
            (self.n_positive + 0.5) / (self.n_rows - self.n_positive + 0.5)
        )
        return Fit(
            self._model(np.zeros(len(self.idf.slots)), intercept),
            params,
            self.n_rows,
            [0.0],
        )

    def _model(self, coefficients: np.ndarray, intercept: float) -> SentimentModel:
        return SentimentModel(
            self.featurizer, self.idf.slots, self.idf.values, coefficients, intercept
        )


@contextmanager
def training_set(
    labelled: DataFrame,
    featurizer: Featurizer,
    min_doc_freq: int = TrainingParams.min_doc_freq,
) -> Iterator[TrainingSet]:
    """Tokenize and hash ``review, label_idx`` rows once, for reuse by the IDF computation and every fit.

    The hashed slots are materialized in shared storage until the context exits, so recovering from a lost
    executor only rereads its partitions instead of recomputing the upstream cleaning.
    """
    num_features = featurizer.num_features
    packed_slots = col("slots")
    hashed_df = labelled.select(
        "label_idx", featurizer.packed_slots(col("review")).alias("slots")
    )
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(SOLVER_SPLIT_BYTES // ROW_GROUPS_PER_SPLIT),
    }
    with scratch_table(hashed_df, write_options) as stored_df:
        stats_df = stored_df.agg(
            count("*"),
            count_if(col("label_idx") == 1),
            total(octet_length(packed_slots)),
        )
        term_counts_df = stored_df.select(
            slot_counts(packed_slots, num_features).alias("term_counts")
        )
        (n_rows, n_positive, n_bytes), idf = run_concurrently(
            stored_df.sparkSession,
            [
                stats_df.first,
                partial(fit_idf, term_counts_df, num_features, min_doc_freq),
            ],
        )
        vectors_df = stored_df.select(
            "label_idx",
            weighted_counts(packed_slots, num_features, idf.slots, idf.values).alias(
                "features"
            ),
        )
        yield TrainingSet(
            stored_df,
            vectors_df,
            featurizer,
            idf,
            min_doc_freq,
            n_rows,
            n_positive,
            n_bytes // SLOT_BYTES,
        )


def train_classifier(
    labelled: DataFrame,
    params: TrainingParams = TrainingParams(),
    featurizer: Featurizer | None = None,
) -> Fit:
    """Fit the IDF weights and the classifier on ``review, label_idx`` rows, as returned by ``select_training``."""
    featurizer = (featurizer or Featurizer()).with_width(params.num_features)
    with training_set(labelled, featurizer, params.min_doc_freq) as train_set:
        return train_set.fit(params)


def train_classifiers(
    labelled: DataFrame,
    param_grid: Sequence[TrainingParams],
    featurizer: Featurizer,
    max_concurrent_fits: int = MAX_CONCURRENT_FITS,
) -> list[Fit]:
    """Fit one model per parameter set and return the results in grid order.

    Parameter sets that differ only in regularization or iteration count share their feature vectors. Among those,
    the ones without an L1 penalty also share passes over the data and count as a single concurrent fit.
    """
    spark = labelled.sparkSession
    fit_semaphore = BoundedSemaphore(max_concurrent_fits)
    params_by_features = defaultdict(list)
    for params in dict.fromkeys(param_grid):
        params_by_features[params.num_features, params.min_doc_freq].append(params)

    def fit_group(train_set: TrainingSet, group: Sequence[TrainingParams]) -> list[Fit]:
        with fit_semaphore:
            return (
                train_set.fit_together(group)
                if len(group) > 1
                else [train_set.fit(*group)]
            )

    def fit_feature_config(num_features: int, min_doc_freq: int) -> list[Fit]:
        with training_set(
            labelled, featurizer.with_width(num_features), min_doc_freq
        ) as train_set:
            param_sets = params_by_features[num_features, min_doc_freq]
            groups = list(
                batched(
                    filter(_can_share_passes, param_sets),
                    max(MAX_WEIGHTS_PER_PASS // num_features, 1),
                )
            )
            groups += [
                [params] for params in param_sets if not _can_share_passes(params)
            ]
            group_results = run_concurrently(
                spark, [partial(fit_group, train_set, group) for group in groups]
            )
            return [fit for group in group_results for fit in group]

    results = run_concurrently(
        spark,
        [partial(fit_feature_config, *config) for config in params_by_features],
        max_concurrent_fits,
    )
    fits_by_params = {fit.params: fit for group in results for fit in group}
    return [fits_by_params[params] for params in param_grid]


def check_binary_labels(labelled: DataFrame) -> None:
    """Raise a ``LabelError`` if any ``label_idx`` is not 0 or 1. No other column is read."""
    label = col("label_idx")
    invalid_df = labelled.filter(label.isNull() | ~label.isin(0, 1))
    n_invalid, min_label, max_label = invalid_df.agg(
        count("*"), F.min(label), F.max(label)
    ).first()
    if n_invalid:
        raise LabelError(
            f"{n_invalid} training rows have a class other than 0 and 1, from {min_label} to {max_label}"
        )


def _can_share_passes(params: TrainingParams) -> bool:
    """Return whether the parameters are valid and L2-only. Out-of-range values are left for MLlib to reject."""
    return params.elastic_net == 0 and params.reg_param >= 0 and params.max_iter >= 0


def _tree_reduce_depth(n_tasks: int) -> int:
    return max(2, math.ceil(math.log(max(n_tasks, 1), GRADIENTS_PER_REDUCER)))
