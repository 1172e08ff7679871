"""Streaming ingestion of uploaded files and reviews into the raw, bronze and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reviewmill.config import layer_table
from reviewmill.functions.measures import utc_date
from reviewmill.operators.audits import quality_audit
from reviewmill.operators.layers import (
    RAW_PAIR_COLUMNS,
    clean_reviews,
    drop_blank_text,
    drop_unlabelled,
    to_bronze,
    to_gold,
)
from reviewmill.operators.merge import hash_raw_pair
from reviewmill.plans.uploads import route_records
from reviewmill.sources.csv_files import validate_uploads
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    append_to_table,
    append_to_tables,
    publish_aggregates,
)
from reviewmill.streaming.state import (
    deduplicate_stream,
    use_rocksdb_state_store,
    use_state_partitions,
)

ARRIVALS = "arrivals"
BRONZE_TABLE = layer_table("bronze", ARRIVALS)
GOLD_TABLE = layer_table("gold", ARRIVALS)
AUDIT_TABLE = "daily_audit"


def start_upload_intake(
    warehouse: Warehouse, uploads: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append the valid records of each uploaded file to its raw table, and invalid ones to ``upload_rejects``."""
    return [
        append_to_tables(
            warehouse,
            "upload_intake",
            validate_uploads(uploads),
            route_records,
            trigger,
        )
    ]


def start_bronze_intake(
    warehouse: Warehouse, reviews: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append every incoming review to ``bronze_arrivals`` and keep ``daily_audit`` up to date.

    The audit has no watermark, so late reviews always count towards their submission date. State is one row per day.
    """
    audit = quality_audit(
        reviews, by=[utc_date(col("submitted_at")).alias("submitted_date")]
    )
    return [
        append_to_table(warehouse, BRONZE_TABLE, to_bronze(reviews, ARRIVALS), trigger),
        publish_aggregates(warehouse, AUDIT_TABLE, audit, trigger),
    ]


def start_gold_intake(
    warehouse: Warehouse,
    reviews: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    table: str = GOLD_TABLE,
) -> list[StreamingQuery]:
    """Append incoming reviews to a gold table, deduplicating raw (review, label) pairs with no time limit.

    The state store holds a 32-byte digest of each pair, so the cost of a batch is independent of the table size.
    """
    pairs = drop_unlabelled(
        drop_blank_text(reviews.select(*RAW_PAIR_COLUMNS))
    ).withColumn("digest", hash_raw_pair())
    gold = to_gold(
        clean_reviews(to_bronze(deduplicate_stream(pairs, ["digest"]), ARRIVALS))
    )
    with use_rocksdb_state_store(reviews.sparkSession), use_state_partitions(
        reviews.sparkSession
    ):
        return [append_to_table(warehouse, table, gold, trigger)]
