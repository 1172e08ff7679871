"""Run batch inference on stored reviews and logged requests with the production model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, when

from reviewmill.operators.layers import union_tables
from reviewmill.operators.serving import (
    SCORE_COLUMNS,
    build_responses,
    measure_rollback_impact,
    score_reviews,
)
from reviewmill.runtime import cached, run_concurrently
from reviewmill.sources.registry import ModelRegistry
from reviewmill.sources.requests import parse_requests
from reviewmill.sources.warehouse import Warehouse

SCORES_TABLE = "review_scores"
RESPONSES_TABLE = "responses"
RECORDS_TABLE = "request_records"
INVALID_REQUESTS_TABLE = "invalid_requests"


def score_table(
    warehouse: Warehouse,
    registry: ModelRegistry,
    reviews: DataFrame,
    version: int | None = None,
) -> None:
    """Overwrite ``review_scores`` with one score per review, tagged with the model version."""
    loaded_version = registry.load(version)
    version_col = lit(loaded_version.number).cast("bigint").alias("model_version")
    scores = score_reviews(reviews, loaded_version.model)
    warehouse.replace(
        SCORES_TABLE, scores.select("review_id", version_col, *SCORE_COLUMNS)
    )


def serve_requests(
    warehouse: Warehouse,
    registry: ModelRegistry,
    requests: DataFrame,
    version: int | None = None,
) -> None:
    """Overwrite ``responses`` with one response per request. Invalid requests get null and do not fail the job."""
    warehouse.replace(
        RESPONSES_TABLE, build_responses(requests, registry.load(version).model)
    )


def unpack_request_log(warehouse: Warehouse, requests: DataFrame) -> None:
    """Write the records of valid requests to ``request_records`` and invalid bodies to ``invalid_requests``."""
    is_invalid = col("texts").isNull()
    parsed = parse_requests(
        requests.select("request_id", "body").dropDuplicates(["request_id"])
    )
    with cached(parsed.withColumn("body", when(is_invalid, col("body")))) as cached_df:
        tables = {
            RECORDS_TABLE: cached_df.select(
                "request_id", posexplode("texts").alias("record_pos", "review")
            ),
            INVALID_REQUESTS_TABLE: cached_df.filter(is_invalid).select(
                "request_id", "body"
            ),
        }
        run_concurrently(
            warehouse.spark,
            [partial(warehouse.replace, table, df) for table, df in tables.items()],
        )


def compare_with_earlier_versions(
    registry: ModelRegistry, reviews: DataFrame
) -> DataFrame:
    """Measure how a rollback to each earlier model version would affect the predictions for these reviews."""
    current = registry.load()
    comparisons = []
    for batch in registry.load_all():
        earlier_models = {
            version.number: version.model
            for version in batch
            if version.number < current.number
        }
        comparisons.append(
            measure_rollback_impact(reviews, current.model, earlier_models)
        )
    return union_tables(comparisons)
