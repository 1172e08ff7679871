"""Scoring streams that track a model registry and switch to a new version at the next batch, without a restart.

When a version is withdrawn, the stream rolls back to the previous one in the same way.

Spark replays uncommitted batches, and the registry may have changed by then. Each batch's model version is therefore
pinned by a marker in the checkpoint before any rows are scored, and a replay reuses that version.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewmill.operators.merge import unseen
from reviewmill.operators.serving import SCORE_COLUMNS, build_responses
from reviewmill.runtime import cached, log
from reviewmill.sources.registry import ModelRegistry, ModelVersion
from reviewmill.sources.storage import join
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    get_checkpoint_folder,
    write_batches,
)

SCORES_TABLE = "versioned_scores"
RESPONSES_TABLE = "versioned_responses"
CORRECTIONS_TABLE = "corrected_scores"

# Version markers to retain, matching Spark's default checkpoint retention. A running query deletes its own older ones.
KEPT_NOTES = 100


class BatchVersionResolver:
    """Resolves the model version for each batch written to a table. Reloads weights only when the version changes."""

    def __init__(self, warehouse: Warehouse, table: str, registry: ModelRegistry):
        self._files = warehouse.files
        self._registry = registry
        self._folder = join(get_checkpoint_folder(warehouse, table), "model_versions")
        self._loaded: ModelVersion | None = None
        self._removers = deque()

    def of_batch(self, batch_id: int) -> ModelVersion:
        """Return the version that was active when the batch was first attempted. Raises if there was none."""
        marker_dir = join(self._folder, str(batch_id))
        if not self._files.names_in(marker_dir):
            self._write_note(marker_dir, self._registry.number_in_service())
        number = int(self._files.names_in(marker_dir)[0])
        if self._loaded is None or self._loaded.number != number:
            self._loaded = self._registry.load(number)
            log.info(
                "%s version %d scores from batch %d on",
                self._registry.name,
                number,
                batch_id,
            )
        return self._loaded

    def _write_note(self, marker_dir: str, number: int) -> None:
        if not self._files.exists(marker_dir):
            self._removers.append(self._files.remover_of_new(marker_dir))
        self._files.make_folder(join(marker_dir, str(number)))
        if len(self._removers) > KEPT_NOTES:
            self._removers.popleft()()


def start_versioned_scoring(
    warehouse: Warehouse,
    reviews: DataFrame,
    registry: ModelRegistry,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append each incoming review's score and model version to ``versioned_scores`` exactly once."""
    score_ddl = ", ".join(f"{name} double" for name in SCORE_COLUMNS)
    warehouse.create_if_missing(SCORES_TABLE, _schema(reviews, "review_id", score_ddl))
    resolver = BatchVersionResolver(warehouse, SCORES_TABLE, registry)

    def score_batch(batch_df: DataFrame, batch_id: int, txn_id: str) -> None:
        version = resolver.of_batch(batch_id)
        scored = version.model.predict(batch_df.select("review_id", "review")).select(
            "review_id", *SCORE_COLUMNS
        )
        warehouse.append_once(
            SCORES_TABLE, _with_model_version(scored, version), txn_id
        )

    return [write_batches(warehouse, SCORES_TABLE, reviews, score_batch, trigger)]


def start_versioned_serving(
    warehouse: Warehouse,
    requests: DataFrame,
    registry: ModelRegistry,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append one response per request id to ``versioned_responses``, with its model version.

    A request that is redelivered after a rollout keeps its original response.
    """
    warehouse.create_if_missing(
        RESPONSES_TABLE, _schema(requests, "request_id", "response string")
    )
    resolver = BatchVersionResolver(warehouse, RESPONSES_TABLE, registry)

    def serve_batch(batch_df: DataFrame, batch_id: int, txn_id: str) -> None:
        version = resolver.of_batch(batch_id)
        with cached(build_responses(batch_df, version.model)) as responses:
            new_responses = unseen(
                responses, warehouse.read(RESPONSES_TABLE), "request_id"
            )
            warehouse.append_once(
                RESPONSES_TABLE, _with_model_version(new_responses, version), txn_id
            )

    return [write_batches(warehouse, RESPONSES_TABLE, requests, serve_batch, trigger)]


def rescore_after_rollback(
    warehouse: Warehouse, reviews: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Rescore the reviews scored by withdrawn versions, and return all scores with the corrections applied.

    ``reviews`` is a static table of the stream's input; rows with the same id must be duplicates. Each affected review
    is rescored once by the active version and written to ``corrected_scores``. The stream's output table is only read,
    so the stream can keep running. The result has every row of that table, with the original version in
    ``first_scored_by``. Rows whose review is missing from ``reviews`` keep their score and version.
    """
    withdrawn = registry.withdrawn()
    version = registry.load()
    scores = warehouse.read(SCORES_TABLE)
    scores = scores.withColumn("first_scored_by", col("model_version"))
    is_stale = col("first_scored_by").isin(withdrawn)
    stale = scores.filter(is_stale)

    affected = reviews.select("review_id", "review").dropDuplicates(["review_id"])
    affected = affected.join(
        stale.select("review_id").distinct(), "review_id", "left_semi"
    )
    rescored = version.model.predict(affected).select("review_id", *SCORE_COLUMNS)
    warehouse.replace(CORRECTIONS_TABLE, _with_model_version(rescored, version))

    score = struct("model_version", *SCORE_COLUMNS)
    corrections = warehouse.read(CORRECTIONS_TABLE).select(
        "review_id", score.alias("correction")
    )
    corrected = stale.join(corrections, "review_id", "left").withColumn(
        "score", coalesce("correction", score)
    )
    return scores.filter(~is_stale).unionByName(
        corrected.select("review_id", "score.*", "first_scored_by")
    )


def _schema(df: DataFrame, key: str, result_ddl: str) -> StructType:
    return StructType.fromDDL(
        f"{key} {df.select(key).dtypes[0][1]}, model_version bigint, {result_ddl}"
    )


def _with_model_version(df: DataFrame, version: ModelVersion) -> DataFrame:
    return df.withColumn("model_version", lit(version.number).cast("bigint"))
