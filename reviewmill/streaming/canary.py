"""Canary a candidate model on a fraction of traffic before a full rollout.

Canary reviews are served by the candidate and shadow-scored by the live model. Both models are then evaluated
on the same reviews; this paired comparison needs far fewer labels than comparing two independent groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    count_if,
    lit,
    sha2,
    sqrt,
    struct,
    substring,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewmill.functions.measures import index_label, share
from reviewmill.operators.serving import SCORE_COLUMNS
from reviewmill.sources.registry import ModelRegistry, ModelVersion
from reviewmill.sources.storage import join
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming.rollout import BatchVersionResolver
from reviewmill.streaming.sinks import AVAILABLE_NOW, Trigger, write_batches

CANARY_TABLE = "canary_scores"
CANARY_PERCENT = 10
BETTER = "better"
WORSE = "worse"
UNDECIDED = "undecided"

# Two equally accurate models reach this z-score by chance about 0.3% of the time (two-sided).
Z_THRESHOLD = 3.0

_CANARY_SCHEMA = "label bigint, on_trial boolean, live_version bigint, live_prediction double, model_version bigint"


def start_canary_scoring(
    warehouse: Warehouse,
    reviews: DataFrame,
    live: ModelRegistry,
    candidates: ModelRegistry,
    percent: int = CANARY_PERCENT,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Score each incoming review with ``score_with_canary`` and append it to ``canary_scores`` exactly once.

    Versions in ``live`` must be promoted from ``candidates``, so that a version number identifies the same model in
    both. The stream tracks both registries: a canary starts when a new candidate is registered, and ends when it is
    promoted or withdrawn from either one. A rolled-back version therefore receives no canary traffic.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    score_schema = StructType.fromDDL(
        ", ".join([_CANARY_SCHEMA, *(f"{name} double" for name in SCORE_COLUMNS)])
    )
    warehouse.create_if_missing(
        CANARY_TABLE, StructType([*reviews.select("review_id").schema, *score_schema])
    )
    live_resolver = BatchVersionResolver(warehouse, CANARY_TABLE, live)
    candidate_resolver = BatchVersionResolver(
        warehouse, join(CANARY_TABLE, "candidate"), candidates
    )

    def score_batch(batch_df: DataFrame, batch_id: int, txn_id: str) -> None:
        current = live_resolver.of_batch(batch_id)
        candidate = candidate_resolver.of_batch(batch_id)
        scores = score_with_canary(
            batch_df,
            current,
            candidate,
            0 if candidate.number in live.withdrawn() else percent,
        )
        warehouse.append_once(CANARY_TABLE, scores, txn_id)

    return [write_batches(warehouse, CANARY_TABLE, reviews, score_batch, trigger)]


def score_with_canary(
    reviews: DataFrame, live: ModelVersion, candidate: ModelVersion, percent: int
) -> DataFrame:
    """Score ``review_id, review, label`` rows, routing ``percent``% of ids to the candidate and the rest to ``live``.

    Each row has the canary flag ``on_trial``, the ``model_version`` that served it, and the ``live_version`` with its
    ``live_prediction``. Routing hashes only the id, so duplicates are routed consistently and a larger percentage
    selects a superset of a smaller one. Null ids are never routed to the candidate, and no rows are unless it is
    newer than the live version. Requires no shuffle.
    """
    is_canary = coalesce(_hash_bucket(col("review_id")) < percent, lit(False)) & (
        candidate.number > live.number
    )
    df = reviews.select("review_id", "review", "label", is_canary.alias("on_trial"))
    df = _with_score(df, live, "live").withColumn(
        "review", when(col("on_trial"), col("review"))
    )
    df = _with_score(df, candidate, "candidate")
    return df.withColumn(
        "answer", when(col("on_trial"), col("candidate")).otherwise(col("live"))
    ).select(
        *("review_id", "label", "on_trial"),
        col("live.model_version").alias("live_version"),
        col("live.prediction").alias("live_prediction"),
        "answer.*",
    )


def evaluate_canary(scores: DataFrame, z_threshold: float = Z_THRESHOLD) -> DataFrame:
    """Rate the candidate as better, worse or undecided for each version pair in ``score_with_canary`` output.

    ``n_wins`` counts the labelled reviews that only the candidate predicted correctly, and ``n_losses`` those that only
    the live model did. ``z`` is the z-score of their difference (McNemar, 1947), or null if both are zero. Duplicate
    deliveries of a review are counted once.
    """
    canary = scores.filter("on_trial").withColumnRenamed(
        "model_version", "candidate_version"
    )
    canary = canary.select(
        "live_version",
        "candidate_version",
        "review_id",
        "label",
        "live_prediction",
        "prediction",
    )
    candidate_pred = col("prediction")
    live_pred = col("live_prediction")
    label = index_label(col("label"))
    by_version_pair = canary.distinct().groupBy("live_version", "candidate_version")
    counts = by_version_pair.agg(
        count("*").alias("n_reviews"),
        count_if(candidate_pred != live_pred).alias("n_changed"),
        count_if((candidate_pred == label) & (live_pred != label)).alias("n_wins"),
        count_if((live_pred == label) & (candidate_pred != label)).alias("n_losses"),
    )
    z = share(col("n_wins") - col("n_losses"), sqrt(col("n_wins") + col("n_losses")))
    verdict = (
        when(z >= z_threshold, BETTER)
        .when(z <= -z_threshold, WORSE)
        .otherwise(UNDECIDED)
    )
    return counts.withColumns({"z": z, "verdict": verdict})


def _with_score(df: DataFrame, version: ModelVersion, output_col: str) -> DataFrame:
    score = struct(
        lit(version.number).cast("bigint").alias("model_version"), *SCORE_COLUMNS
    )
    return version.model.predict(df).select(*df.columns, score.alias(output_col))


def _hash_bucket(review_id: Column) -> Column:
    """Map an id to a bucket in 0-99, using the first eight hex digits of its SHA-256 so other systems can match it."""
    return (
        conv(substring(sha2(review_id.cast("string"), 256), 1, 8), 16, 10).cast(
            "bigint"
        )
        % 100
    )
