"""Backfills for the streaming jobs. Each replays a stored table, with restarts, and returns the job's output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from reviewmill.operators.audits import raw_table_audit
from reviewmill.operators.layers import GOLD_FEATURES
from reviewmill.plans.uploads import read_loaded_records
from reviewmill.plans.chain import get_model_registry
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming import canary, ingest, monitors, scoring
from reviewmill.streaming.replay import StreamJob, replay_table, replay_uploads


def stream_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the uploads as files to a watched directory and count the records ingested into the raw tables."""
    warehouse = Warehouse.fresh(spark, "stream")
    replay_uploads(
        warehouse,
        InputTables(spark, folder).table("review_uploads"),
        ingest.start_upload_intake,
    )
    return raw_table_audit(read_loaded_records(warehouse))


def stream_bronze_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the new reviews into bronze and return the running audit counts per day."""
    return _replay_as_stream(
        InputTables(spark, folder), "new_reviews", ingest.start_bronze_intake
    ).read(ingest.AUDIT_TABLE)


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the new reviews into a gold table and return that table."""
    warehouse = _replay_as_stream(
        InputTables(spark, folder), "new_reviews", ingest.start_gold_intake
    )
    return warehouse.read(ingest.GOLD_TABLE).select(*GOLD_FEATURES)


def stream_score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Score each new review as it arrives, including duplicate deliveries."""
    inputs = InputTables(spark, folder)
    job = partial(scoring.start_review_scoring, model=inputs.model_in_service())
    return _replay_as_stream(inputs, "new_reviews", job).read(scoring.SCORES_TABLE)


def stream_model_canary(spark: SparkSession, folder: str) -> DataFrame:
    """Canary-test the latest version against the previous one on 10% of incoming reviews and return the verdict."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.fresh(spark, "stream")
    candidate_registry = inputs.registry()
    live_registry = get_model_registry(warehouse, "live")
    *_, previous = (
        candidate_registry.versions()
        .select("model_version")
        .orderBy(desc("model_version"))
        .take(2)
    )
    live_registry.promote(candidate_registry, previous.model_version)
    job = partial(
        canary.start_canary_scoring, live=live_registry, candidates=candidate_registry
    )
    replay_table(warehouse, inputs.table("new_reviews"), job)
    return canary.evaluate_canary(warehouse.read(canary.CANARY_TABLE))


def stream_serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write one response per request as it arrives, ignoring duplicate deliveries."""
    inputs = InputTables(spark, folder)
    job = partial(scoring.start_request_serving, model=inputs.model_in_service())
    return _replay_as_stream(inputs, "scoring_requests", job).read(
        scoring.RESPONSES_TABLE
    )


def stream_hourly_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the scoring service's records and predicted classes per UTC hour."""
    inputs = InputTables(spark, folder)
    job = partial(monitors.start_hourly_monitor, model=inputs.model_in_service())
    return _replay_as_stream(inputs, "scoring_requests", job).read(
        monitors.HOURLY_TABLE
    )


def stream_rolling_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the serving model's accuracy on incoming labelled reviews over sliding seven-day windows."""
    inputs = InputTables(spark, folder)
    job = partial(monitors.start_accuracy_monitor, model=inputs.model_in_service())
    return _replay_as_stream(inputs, "new_reviews", job).read(monitors.ACCURACY_TABLE)


def _replay_as_stream(inputs: InputTables, table: str, job: StreamJob) -> Warehouse:
    warehouse = Warehouse.fresh(inputs.spark, "stream")
    replay_table(warehouse, inputs.table(table), job)
    return warehouse
