"""Score documents for toxicity with a convolutional network and reject them using per-language thresholds.

The network is trained on a bounded sample of the labelled documents and then scores each full text without shuffling
it. Thresholds are calibrated on all labelled documents, each scored by a network that was not trained on it.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from reviewmill.llm.learning import clean_binary_labels, bounded_sample
from reviewmill.llm.staging import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
    optional_string_column,
    staging,
    unique_column_name,
)
from reviewmill.llm.text_cnn import CnnConfig, TextCnn, hash_words, train_cnn
from reviewmill.llm.words import make_text_udf, mix64, iter_text_chunks
from reviewmill.sources.storage import materialize_for_application

# Per-class limits on the training sample: number of documents and total text size in bytes.
MAX_EXAMPLES = 3000
MAX_EXAMPLE_BYTES = 8 * 2**20

DEFAULT_THRESHOLD = 0.5

# Weight, in documents, of the cross-language prior used to smooth each language's counts. The prior dominates the
# threshold for a language with few labels and has less influence as the label count grows.
SMOOTHING_EXAMPLES = 20

_CALIBRATION_FOLDS = 3
_NO_FOLD = -1
_THRESHOLD_STEPS = 100
_NEAR_DUPLICATE_SKETCH_SIZE = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the ``label`` of each ``seen`` and ``unseen`` document, keyed by ``DOCUMENT_KEY``.

    ``seen`` holds the training documents, with near-duplicates counted once. Each has an out-of-fold ``fold_score``
    from a network trained without it.
    """

    network: TextCnn
    seen: DataFrame
    unseen: DataFrame

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1, higher for toxic texts. Texts are not truncated, and null is scored as empty."""
        network = self.network
        return make_text_udf(
            lambda texts: {"score": network.scores(texts)}, "score double"
        )(text)["score"]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    shape: CnnConfig = CnnConfig(),
) -> ToxicityModel:
    """Train the network on ``labels``, a table of ``doc_id`` and ``label`` (1 toxic, 0 non-toxic).

    Null and invalid labels are ignored, as are ids with conflicting labels. Exact and near-duplicates in the sample are
    deduplicated. If the labels cover fewer than two classes, all texts get the same score, which is below 0.5 unless
    the only class is toxic.
    """
    text_bytes = coalesce(octet_length("text"), lit(0)).alias("bytes")
    key_hash = xxhash64(*DOCUMENT_KEY)
    with staging(documents.sparkSession) as materialize:
        labelled = materialize(
            select_with_document_key(documents, text_bytes)
            .join(clean_binary_labels(labels), "doc_id")
            .distinct()
        )
        eligible = labelled.filter(col("bytes") <= max_example_bytes)
        sample = eligible.limit(0)
        for label, count in eligible.groupBy("label").count().collect():
            sample = sample.union(
                bounded_sample(
                    eligible.filter(col("label") == label),
                    count,
                    max_examples,
                    key_hash,
                )
            )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("label").orderBy(key_hash)
        )
        sample = materialize(
            sample.withColumn("spent", cumulative_bytes).filter(
                col("spent") <= max_example_bytes
            )
        )

        texts = select_with_document_key(documents, col("text").cast("binary")).join(
            broadcast(sample), list(DOCUMENT_KEY)
        )
        fold_results = materialize(
            _fit_folds(
                texts.select(key_hash.alias("luck"), "label", "text").distinct(), shape
            )
        )
        network_row = fold_results.select("network").dropna().first()
        network = (
            TextCnn(**pickle.loads(network_row.network))
            if network_row
            else train_cnn([], np.empty(0, np.int64), shape)
        )
        seen = materialize_for_application(
            sample.join(fold_results, key_hash == col("luck")).select(
                *DOCUMENT_KEY, "label", "fold_score"
            )
        )
        unseen = materialize_for_application(
            labelled.join(sample, list(DOCUMENT_KEY), "left_anti").select(
                *DOCUMENT_KEY, "label"
            )
        )
    return ToxicityModel(network, seen, unseen)


def fit_language_thresholds(
    scored: DataFrame, borrowed: float = SMOOTHING_EXAMPLES
) -> tuple[DataFrame, float]:
    """Return a ``threshold`` per language and a global threshold, from rows of ``lang``, ``score`` and ``label``.

    Each threshold is the multiple of 0.01 closest to 0.5 whose F1 is no more than one standard error below any other
    candidate's. A language's counts are smoothed with the pooled counts of all languages, scaled to a total weight of
    ``borrowed`` rows. A null ``lang`` is treated as its own language.
    """
    score_bin = (
        least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
        .cast("int")
        .alias("step")
    )
    counts = scored.groupBy("lang", score_bin).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    )
    candidates = counts.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_rejected = (col("step") >= col("cut")).cast("int")
    lang_counts = candidates.groupBy("lang", "cut").agg(
        F.sum(is_rejected * col("toxic")).alias("caught"),
        F.sum(is_rejected * col("rows") + col("toxic")).alias("at_stake"),
        F.sum("rows").alias("rows"),
    )
    pooled = lang_counts.groupBy("cut").agg(
        struct(*(F.sum(name).alias(name) for name in lang_counts.columns[2:])).alias(
            "pooled"
        )
    )
    global_row = _choose_thresholds(
        pooled.select(lit("").alias("lang"), "cut", "pooled.*")
    ).first()
    pseudocounts = {
        name: borrowed * col("pooled")[name] / col("pooled.rows")
        for name in ("caught", "at_stake")
    }
    smoothed = lang_counts.join(broadcast(pooled), "cut").withColumns(
        {name: col(name) + pseudocounts[name] for name in pseudocounts}
    )
    return _choose_thresholds(smoothed), (
        global_row.threshold if global_row else DEFAULT_THRESHOLD
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the ``threshold`` for the document's ``lang``, and ``rejected`` (``score >= threshold``).

    The score depends only on the text, so ids may be null or duplicated. Null text is scored as empty, and long texts
    are not truncated. Thresholds are calibrated on the labelled subset of ``documents``. A language with no labelled
    documents falls back to the global threshold, which is 0.5 if no document is labelled.
    """
    with staging(documents.sparkSession) as materialize:
        scored = materialize(
            select_with_document_key(
                documents, "lang", model.score(col("text")).alias("score")
            )
        )
        labelled = scored.join(
            model.seen.unionByName(model.unseen, allowMissingColumns=True),
            list(DOCUMENT_KEY),
        )
        labelled = materialize(
            labelled.withColumn("score", coalesce("fold_score", "score")).distinct()
        )
        thresholds, global_threshold = fit_language_thresholds(labelled)
        thresholds = materialize_for_application(thresholds)
        scores = materialize_for_application(
            scored.groupBy(*DOCUMENT_KEY).agg(F.max("score").alias("score"))
        )

    joined = join_on_document_key(
        documents, scores, lambda matched: {"score": matched["score"]}
    )
    lang_col, threshold_col = (
        unique_column_name(joined.columns, name) for name in ("lang", "threshold")
    )
    joined = joined.join(
        thresholds.toDF(lang_col, threshold_col),
        col("lang").eqNullSafe(col(lang_col)),
        "left",
    )
    threshold = coalesce(threshold_col, lit(global_threshold))
    return joined.withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    ).drop(lang_col, threshold_col)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` does not reject, unchanged.

    Without a ``lang`` column, all rows are treated as one language.
    """
    scoring_input = documents.select(
        struct("*").alias("row"),
        "doc_id",
        "text",
        optional_string_column(documents, "lang"),
    )
    return score_toxicity(scoring_input, model).filter(~col("rejected")).select("row.*")


def _choose_thresholds(counts: DataFrame) -> DataFrame:
    """Select each language's threshold by F1, using the one-standard-error rule.

    For each candidate ``cut``, ``caught`` is the true positive count and ``at_stake`` is the F1 denominator (toxic plus
    rejected documents).
    """
    f1 = coalesce(try_divide(2 * col("caught"), col("at_stake")), lit(0.0))
    std_error = coalesce(
        sqrt(try_divide(f1 * F.abs(1 - f1), col("at_stake"))), lit(0.0)
    )
    near_optimal = counts.withColumn(
        "bar", F.max(f1 - std_error).over(Window.partitionBy("lang"))
    ).filter(f1 >= col("bar"))
    threshold = col("cut") / _THRESHOLD_STEPS
    distance = F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    return near_optimal.groupBy("lang").agg(
        min_by(threshold, struct(distance, "cut")).alias("threshold")
    )


def _fit_folds(examples: DataFrame, shape: CnnConfig) -> DataFrame:
    """Return one row with the ``network`` trained on the full sample, and one row per example with its ``fold_score``.

    Each fit runs in its own task, since training needs many times more memory than the resulting network.
    """

    def fit_fold(sample: pa.Table) -> pa.Table:
        fold = sample["fold"][0].as_py()
        sample, word_hashes = _drop_near_duplicate_examples(sample.sort_by("luck"))
        train_mask = sample["luck"].to_numpy() % _CALIBRATION_FOLDS != fold
        network = train_cnn(
            list(compress(word_hashes, train_mask)),
            sample["label"].to_numpy()[train_mask],
            shape,
        )
        held_out = sample.filter(~train_mask)
        scores = [
            score
            for texts in iter_text_chunks(held_out.select(["text"]).to_batches())
            for score in network.scores(texts)
        ]
        rows = [
            {"luck": key_hash, "fold_score": score}
            for key_hash, score in zip(held_out["luck"].to_pylist(), scores)
        ]
        rows += [{"network": pickle.dumps(vars(network))}] if fold == _NO_FOLD else []
        return pa.Table.from_pylist(
            rows,
            pa.schema({"luck": "int64", "fold_score": "double", "network": "binary"}),
        )

    folds = examples.withColumn(
        "fold", explode(sequence(lit(_NO_FOLD), lit(_CALIBRATION_FOLDS - 1)))
    )
    folds = folds.repartition(4 * _CALIBRATION_FOLDS, "fold")
    return folds.groupBy("fold").applyInArrow(
        fit_fold, "luck bigint, fold_score double, network binary"
    )


def _drop_near_duplicate_examples(
    examples: pa.Table,
) -> tuple[pa.Table, list[np.ndarray]]:
    """Drop near-duplicates of earlier examples and return the remaining examples with their word hashes.

    Otherwise, a toxic document duplicated a hundred times would make all its rare words look toxic and would leak into
    every fold.
    """
    word_hashes = []
    keep_mask = []
    seen_shingles = set()
    for text, label in zip(examples["text"].to_pylist(), examples["label"].to_pylist()):
        hashes = hash_words([text or b""])[0]
        shingles = mix64(mix64(mix64(hashes[:-2, 0]) + hashes[1:-1, 0]) + hashes[2:, 0])
        sketch = {
            (label, shingle)
            for shingle in np.sort(shingles)[:_NEAR_DUPLICATE_SKETCH_SIZE].tolist()
        }
        keep_mask.append(2 * len(sketch & seen_shingles) <= len(sketch))
        if keep_mask[-1]:
            word_hashes.append(hashes)
        seen_shingles |= sketch
    return examples.filter(keep_mask), word_hashes
