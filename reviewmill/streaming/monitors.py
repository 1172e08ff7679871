"""Streaming metrics for the live model.

Records are deduplicated and aggregated by event time, with no watermark to drop late data. This
requires one state entry per record id, stored on disk in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from reviewmill.config import NEGATIVE_LABEL, POSITIVE_LABEL
from reviewmill.functions.measures import index_label, share, utc_date, utc_hour
from reviewmill.operators.classifier import SentimentModel
from reviewmill.operators.serving import drop_placeholder_rows, explode_requests
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming.sinks import AVAILABLE_NOW, Trigger, publish_aggregates
from reviewmill.streaming.state import deduplicate_stream, use_rocksdb_state_store

HOURLY_TABLE = "hourly_predictions"
ACCURACY_TABLE = "rolling_accuracy"
ACCURACY_WINDOW_DAYS = 7


def hourly_predictions(requests: DataFrame, model: SentimentModel) -> DataFrame:
    """Count records per UTC hour by predicted class. Records with no text are counted as unscored."""
    scored = model.predict(
        drop_placeholder_rows(explode_requests(requests, keep=["received_at"]))
    )
    records = scored.select("request_id", "record_pos", "received_at", "prediction")
    prediction = col("prediction")
    return (
        deduplicate_stream(records, ["request_id", "record_pos"])
        .groupBy(utc_hour(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("n_records"),
            count_if(prediction.eqNullSafe(1.0)).alias("n_positive"),
            count_if(prediction.eqNullSafe(0.0)).alias("n_negative"),
            count_if(prediction.isNull()).alias("n_unscored"),
        )
    )


def rolling_accuracy(
    reviews: DataFrame, model: SentimentModel, days: int = ACCURACY_WINDOW_DAYS
) -> DataFrame:
    """Compute accuracy on labelled reviews over sliding windows of ``days`` UTC days, with a one-day slide."""
    labelled = reviews.filter(
        col("label").isin(NEGATIVE_LABEL, POSITIVE_LABEL) & col("review").isNotNull()
    )
    is_correct = col("prediction") == index_label(col("label"))
    outcomes = model.predict(labelled).select(
        "review_id", "submitted_at", is_correct.alias("is_correct")
    )
    window_counts = (
        deduplicate_stream(outcomes, ["review_id"])
        .groupBy(window("submitted_at", f"{days} days", "1 day"))
        .agg(count("*").alias("n_reviews"), count_if("is_correct").alias("n_correct"))
    )
    return window_counts.select(
        utc_date(col("window.start")).alias("window_start"),
        "n_reviews",
        "n_correct",
        share(col("n_correct"), col("n_reviews")).alias("accuracy"),
    )


def start_hourly_monitor(
    warehouse: Warehouse,
    requests: DataFrame,
    model: SentimentModel,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start a query that keeps the ``hourly_predictions`` table up to date."""
    with use_rocksdb_state_store(requests.sparkSession):
        return [
            publish_aggregates(
                warehouse, HOURLY_TABLE, hourly_predictions(requests, model), trigger
            )
        ]


def start_accuracy_monitor(
    warehouse: Warehouse,
    reviews: DataFrame,
    model: SentimentModel,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start a query that keeps the ``rolling_accuracy`` table up to date."""
    with use_rocksdb_state_store(reviews.sparkSession):
        return [
            publish_aggregates(
                warehouse, ACCURACY_TABLE, rolling_accuracy(reviews, model), trigger
            )
        ]
