"""Ingest CSV data into the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewmill.config import SPLITS
from reviewmill.operators.layers import union_tables
from reviewmill.runtime import cached, run_concurrently
from reviewmill.sources.csv_dialects import REVIEW_SCHEMA, CsvDialect, read_csv
from reviewmill.sources.csv_files import (
    validate_exports,
    validate_uploads,
    is_accepted,
    is_rejected,
)
from reviewmill.sources.storage import scratch_table
from reviewmill.sources.warehouse import Warehouse

REJECTS_TABLE = "upload_rejects"
EXPORT_REJECTS_TABLE = "export_rejects"
DIALECT_REJECTS_TABLE = "csv_rejects"
UNKNOWN_SPLIT_TABLE = "raw_other"


def raw_table_name(split: str) -> str:
    return f"raw_{split}"


def route_records(checked: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``validate_uploads`` by target table. Also supports streaming DataFrames.

    Valid records with an unknown split go to a separate table so that they are not lost.
    """
    split_name = col("split_name")
    accepted = checked.filter(is_accepted()).select(
        "upload_id", "split_name", "review", "label"
    )
    rejected = checked.filter(is_rejected()).select(
        "upload_id", "split_name", "record_pos", "reason", "rejected"
    )
    return {
        REJECTS_TABLE: rejected,
        **{
            raw_table_name(split): accepted.filter(split_name == split).drop(
                "split_name"
            )
            for split in SPLITS
        },
        UNKNOWN_SPLIT_TABLE: accepted.filter(~split_name.isin(*SPLITS)),
    }


def load_uploads(warehouse: Warehouse, uploads: DataFrame) -> None:
    """Overwrite the raw tables with the valid records of uploads given as ``upload_id, split_name, content`` rows.

    Invalid files and records go to ``upload_rejects`` with a reason. Each file is parsed once.
    """
    with cached(
        validate_uploads(uploads.select("upload_id", "split_name", "content"))
    ) as validated:
        tables = route_records(validated)
        warehouse.replace(REJECTS_TABLE, tables.pop(REJECTS_TABLE))
        run_concurrently(
            warehouse.spark,
            [partial(warehouse.replace, table, df) for table, df in tables.items()],
        )


def load_csv_files(warehouse: Warehouse, paths: Mapping[str, str]) -> None:
    """Overwrite each split's raw table with the valid records of the large CSV files at its path.

    Invalid files and records go to ``export_rejects`` with a reason. Each file is parsed once.
    """
    spark = warehouse.spark
    split_name = col("split_name")
    split_dfs = [
        validate_exports(spark, path).withColumn("split_name", lit(split))
        for split, path in paths.items()
    ]
    with scratch_table(union_tables(split_dfs)) as validated:
        accepted = validated.filter(~is_rejected())
        tables = {
            raw_table_name(split): accepted.filter(split_name == split).select(
                "review", "label"
            )
            for split in paths
        }
        tables[EXPORT_REJECTS_TABLE] = validated.filter(is_rejected()).select(
            "file", "split_name", "reason", "rejected"
        )
        run_concurrently(
            spark,
            [partial(warehouse.replace, table, df) for table, df in tables.items()],
        )


def load_dialect_files(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    dialect: CsvDialect,
    declared_schema: str = REVIEW_SCHEMA,
) -> None:
    """Overwrite each split's raw table with the records at its path that match ``declared_schema``.

    Extra columns are kept, with names and types inferred from the files. Non-matching records go to
    ``csv_rejects`` with a reason. All splits are parsed before any table is overwritten.
    """
    spark = warehouse.spark
    with ExitStack() as stack:
        results = {
            split: stack.enter_context(
                read_csv(spark, paths[split], dialect, declared_schema)
            )
            for split in paths
        }
        tables = {
            raw_table_name(split): result.accepted for split, result in results.items()
        }
        rejects = [
            result.rejected.withColumn("split_name", lit(split))
            for split, result in results.items()
        ]
        tables[DIALECT_REJECTS_TABLE] = union_tables(rejects)
        run_concurrently(
            spark,
            [partial(warehouse.replace, table, df) for table, df in tables.items()],
        )


def read_loaded_records(warehouse: Warehouse) -> DataFrame:
    """Return ``upload_id, split_name, review, label`` for all uploaded records in the raw tables."""
    split_dfs = [
        warehouse.read(raw_table_name(split)).withColumn("split_name", lit(split))
        for split in SPLITS
    ]
    return union_tables([warehouse.read(UNKNOWN_SPLIT_TABLE), *split_dfs])
