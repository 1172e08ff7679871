"""Incrementally ingest CSV files of any dialect and size into a raw table, exactly once.

The stream contains only the paths of new files. Each micro-batch is then parsed as a batch load, so a large file is
split across tasks, which Spark's built-in CSV streaming source cannot do for multiline records.

A long-lived table needs a stable schema, rather than one inferred from the latest files. The table therefore has the
declared columns, and any extra fields are stored as strings in a single map column.
"""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, map_filter, map_from_arrays
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType, StringType, StructType

from reviewmill.plans.uploads import DIALECT_REJECTS_TABLE, raw_table_name
from reviewmill.runtime import log
from reviewmill.sources.csv_dialects import (
    OWN_HEADER,
    REJECTED_SCHEMA,
    REVIEW_SCHEMA,
    SAME_HEADER,
    CsvDialect,
    read_csv,
)
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming.sinks import AVAILABLE_NOW, Trigger, write_batches
from reviewmill.streaming.sources import MAX_BATCH_FILES, read_path_stream

EXTRA_FIELDS_COLUMN = "further"

_EXTRA_FIELDS_TYPE = MapType(StringType(), StringType())
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def start_csv_ingestion(
    warehouse: Warehouse,
    split: str,
    folder: str,
    dialect: CsvDialect = CsvDialect(),
    declared: str = REVIEW_SCHEMA,
    trigger: Trigger = AVAILABLE_NOW,
    max_batch_files: int = MAX_BATCH_FILES,
) -> StreamingQuery:
    """Append records from new files under ``folder`` to the split's raw table, and invalid ones to ``csv_rejects``.

    The raw table has the ``declared`` columns plus ``further``, a map of the non-null extra fields from lowercased name
    to raw value. Unless the dialect is headerless, each file is parsed with its own header, so a file with an invalid
    header is rejected without failing the stream. Files must arrive atomically (e.g. by rename) and must not be
    modified afterwards. At most ``max_batch_files`` paths are collected to the driver per batch.
    """
    table = raw_table_name(split)
    schema = StructType.fromDDL(declared)
    if EXTRA_FIELDS_COLUMN in map(str.lower, schema.names):
        raise ValueError(f"no declared column may be called {EXTRA_FIELDS_COLUMN}")
    if dialect.header == SAME_HEADER:
        dialect = replace(dialect, header=OWN_HEADER)
    _create_or_validate_table(
        warehouse,
        table,
        StructType(list(schema)).add(EXTRA_FIELDS_COLUMN, _EXTRA_FIELDS_TYPE),
    )
    _create_or_validate_table(
        warehouse,
        DIALECT_REJECTS_TABLE,
        StructType.fromDDL(f"{REJECTED_SCHEMA}, split_name string"),
    )

    def ingest_batch(paths_df: DataFrame, batch_id: int, txn_id: str) -> None:
        paths = [
            _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path) for (path,) in paths_df.collect()
        ]
        if not paths:
            return
        with read_csv(
            warehouse.spark, paths, dialect, declared, infer_types=False
        ) as parsed:
            warehouse.append_once(
                table, _with_extra_fields(parsed.accepted, len(schema)), txn_id
            )
            warehouse.append_once(
                DIALECT_REJECTS_TABLE,
                parsed.rejected.withColumn("split_name", lit(split)),
                txn_id,
            )
        log.info(
            "batch %d added %d files to %s",
            batch_id,
            len(paths),
            warehouse.qualified(table),
        )

    path_stream = read_path_stream(warehouse.spark, folder, max_batch_files)
    return write_batches(
        warehouse, f"csv_intake_{split}", path_stream, ingest_batch, trigger
    )


def _create_or_validate_table(
    warehouse: Warehouse, table: str, schema: StructType
) -> None:
    """Create the table if it is missing, and fail on a schema mismatch before any file is processed."""
    warehouse.create_if_missing(table, schema)
    actual, expected = (
        sorted(field.simpleString().lower() for field in struct)
        for struct in (warehouse.read(table).schema, schema)
    )
    if actual != expected:
        raise ValueError(
            f"{warehouse.qualified(table)} has the columns {actual}, but these files need {expected}"
        )


def _with_extra_fields(df: DataFrame, n_declared: int) -> DataFrame:
    """Pack the columns after the declared ones into a map. Selects by position, since their names are arbitrary."""
    names = df.columns
    aliases = [f"field_{position}" for position in range(len(df.columns))]
    keys = array(*(lit(name.lower()) for name in names[n_declared:]))
    extras = map_from_arrays(
        keys.cast("array<string>"), array(*aliases[n_declared:]).cast("array<string>")
    )
    non_null_extras = map_filter(extras, lambda _, value: value.isNotNull())
    return (
        df.toDF(*aliases)
        .select(*aliases[:n_declared], non_null_extras)
        .toDF(*names[:n_declared], EXTRA_FIELDS_COLUMN)
    )
