"""Streaming review scoring and request serving with a fixed model. See ``rollout`` for registry-backed streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewmill.operators.classifier import SentimentModel
from reviewmill.operators.merge import unseen
from reviewmill.operators.serving import SCORE_COLUMNS, build_responses
from reviewmill.runtime import cached
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    append_to_table,
    merge_batches,
)

SCORES_TABLE = "streamed_scores"
RESPONSES_TABLE = "streamed_responses"


def start_review_scoring(
    warehouse: Warehouse,
    reviews: DataFrame,
    model: SentimentModel,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append a score for every incoming review to ``streamed_scores``. The query is stateless and needs no shuffle."""
    scores = model.predict(reviews).select("review_id", *SCORE_COLUMNS)
    return [append_to_table(warehouse, SCORES_TABLE, scores, trigger)]


def start_request_serving(
    warehouse: Warehouse,
    requests: DataFrame,
    model: SentimentModel,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append one response per request id to ``streamed_responses``, however late a duplicate arrives.

    Requests are deduplicated against the stored responses, so the first response is kept even if the
    model changes or the checkpoint is lost.
    """
    warehouse.create_if_missing(
        RESPONSES_TABLE, StructType.fromDDL("request_id bigint, response string")
    )

    def serve_batch(batch_df: DataFrame) -> None:
        with cached(build_responses(batch_df, model)) as responses:
            warehouse.append(
                RESPONSES_TABLE,
                unseen(responses, warehouse.read(RESPONSES_TABLE), "request_id"),
            )

    return [merge_batches(warehouse, RESPONSES_TABLE, requests, serve_batch, trigger)]
