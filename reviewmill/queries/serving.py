"""Queries that apply the serving model to new reviews and logged requests, using their raw, uncleaned text."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewmill.config import DEFAULT_MODEL_NAME
from reviewmill.operators import serving
from reviewmill.plans import scoring
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.spark_models import export_model
from reviewmill.sources.storage import new_scratch_path
from reviewmill.sources.warehouse import Warehouse


def score_new_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write one score per new review, tagged with the model version, and return the scores table."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.fresh(spark, "scoring")
    scoring.score_table(warehouse, inputs.registry(), inputs.table("new_reviews"))
    return warehouse.read(scoring.SCORES_TABLE)


def export_model_for_spark(spark: SparkSession, folder: str) -> DataFrame:
    """Export the serving model and score the new reviews with non-null text using only Spark ML."""
    inputs = InputTables(spark, folder)
    path = export_model(
        spark,
        inputs.registry().load(),
        new_scratch_path(spark, "exported"),
        DEFAULT_MODEL_NAME,
    )

    scored = PipelineModel.load(path).transform(
        inputs.table("new_reviews").filter(col("review").isNotNull())
    )
    version = lit(int(path.rpartition("/")[2])).cast("bigint").alias("model_version")
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    return scored.select("review_id", version, margin, "prediction").dropDuplicates(
        ["review_id"]
    )


def serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON response per logged request (null if the request is invalid) and return the responses table."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.fresh(spark, "serving")
    scoring.serve_requests(
        warehouse, inputs.registry(), inputs.table("scoring_requests")
    )
    return warehouse.read(scoring.RESPONSES_TABLE)


def request_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the request log and return the text of each record in the valid requests."""
    return _load_request_log(spark, folder).read(scoring.RECORDS_TABLE)


def invalid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the request log and return the quarantined request bodies, for follow-up with their callers."""
    return _load_request_log(spark, folder).read(scoring.INVALID_REQUESTS_TABLE)


def request_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, records and errors per UTC day."""
    return serving.summarize_request_health(
        InputTables(spark, folder).table("scoring_requests")
    )


def product_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the predicted sentiment of the new reviews by product."""
    inputs = InputTables(spark, folder)
    return serving.product_sentiment(
        inputs.table("new_reviews"), inputs.model_in_service()
    )


def raw_vs_cleaned_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the training-serving skew caused by training on cleaned text but scoring raw text."""
    inputs = InputTables(spark, folder)
    return serving.measure_cleaning_impact(
        inputs.table("new_reviews"), inputs.model_in_service()
    )


def version_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count the predictions on new reviews that would change after a rollback to each earlier version."""
    inputs = InputTables(spark, folder)
    return scoring.compare_with_earlier_versions(
        inputs.registry(), inputs.table("new_reviews")
    )


def _load_request_log(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark, "requests")
    scoring.unpack_request_log(
        warehouse, InputTables(spark, folder).table("scoring_requests")
    )
    return warehouse
