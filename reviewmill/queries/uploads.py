"""Queries that validate and load uploaded CSV files and run the end-to-end training pipeline on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmill.config import SPLITS
from reviewmill.operators.audits import row_count, upload_audit
from reviewmill.plans.chain import run_pipeline
from reviewmill.plans.runs import METRIC_COLUMNS, read_run_history
from reviewmill.plans.uploads import REJECTS_TABLE, load_uploads, read_loaded_records
from reviewmill.sources.csv_files import validate_uploads
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.warehouse import Warehouse


def csv_upload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status and the accepted and rejected record counts of each uploaded file."""
    uploads = InputTables(spark, folder).table("review_uploads")
    return upload_audit(validate_uploads(uploads), by=["upload_id", "split_name"])


def csv_upload_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploads into the raw tables and return the valid records, unmodified."""
    return read_loaded_records(_loaded(spark, folder))


def csv_upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploads and return the rejected files and records, so that the sender can fix them."""
    return _loaded(spark, folder).read(REJECTS_TABLE)


def uploads_to_registered_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the uploads and return one row with per-stage row counts and the test metrics."""
    inputs = InputTables(spark, folder)
    warehouse = Warehouse.fresh(spark, "chain")
    run_pipeline(
        warehouse, inputs.table("review_uploads"), featurizer=inputs.featurizer()
    )
    tables = [f"{layer}_{split}" for layer in ("raw", "gold") for split in SPLITS]
    row_counts = [
        row_count(warehouse.read(table)).scalar().alias(f"n_{table}")
        for table in tables
    ]
    return read_run_history(warehouse).select(
        *row_counts, "n_train", "n_test", *METRIC_COLUMNS
    )


def _loaded(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark, "uploads")
    load_uploads(warehouse, InputTables(spark, folder).table("review_uploads"))
    return warehouse
