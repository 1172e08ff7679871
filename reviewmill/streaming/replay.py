"""Replay stored rows through a streaming job, to backfill its tables or test checkpoint recovery.

Each row is replayed once, unchanged, in one of several deliveries. For each delivery the job restarts
from its checkpoint and stops when it has caught up. Rows are assigned round-robin, so duplicates and
rows from the same hour are spread across batches, with restarts between them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from reviewmill.runtime import session_settings
from reviewmill.sources.storage import join
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming.sinks import await_queries
from reviewmill.streaming.sources import (
    get_file_listing_settings,
    read_parquet_stream,
    read_upload_stream,
)

NUM_DELIVERIES = 3

StreamJob = Callable[[Warehouse, DataFrame], Sequence[StreamingQuery]]


def replay_table(
    warehouse: Warehouse,
    df: DataFrame,
    job: StreamJob,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay a table's rows through the job as Parquet files."""

    def stage_files(folder: str) -> None:
        _assign_deliveries(df, deliveries).write.partitionBy("delivery").parquet(folder)

    _replay(
        warehouse,
        stage_files,
        lambda input_dir: read_parquet_stream(warehouse.spark, input_dir, df.schema),
        job,
    )


def replay_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    job: StreamJob,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay ``split_name, content`` rows through the job as one CSV file each.

    Spark's text writer ends each file with a line separator. CRLF is used because it cannot alter a record: a bare LF
    would combine with a trailing CR in the last field and turn it into a line terminator.
    """

    def stage_files(folder: str) -> None:
        files = _assign_deliveries(uploads, deliveries).select(
            "delivery", "split_name", "content"
        )
        files.write.partitionBy("delivery", "split_name").option(
            "maxRecordsPerFile", 1
        ).text(folder, lineSep="\r\n")

    with session_settings(warehouse.spark, get_file_listing_settings(warehouse.spark)):
        _replay(
            warehouse,
            stage_files,
            lambda input_dir: read_upload_stream(warehouse.spark, input_dir),
            job,
        )


def _assign_deliveries(df: DataFrame, deliveries: int) -> DataFrame:
    return df.withColumn(
        "delivery", pmod(monotonically_increasing_id(), lit(deliveries))
    )


def _replay(
    warehouse: Warehouse,
    stage_files: Callable[[str], None],
    read_stream: Callable[[str], DataFrame],
    job: StreamJob,
) -> None:
    files = warehouse.files
    input_dir = warehouse.folder("inbox")
    files.make_folder(input_dir)
    stream = read_stream(input_dir)
    with files.temporary_folder(warehouse.location) as temp_dir:
        staging_dir = join(temp_dir, "staged")
        replay_id = temp_dir.rpartition("/")[2]
        stage_files(staging_dir)
        partitions = [
            name for name in files.names_in(staging_dir) if name.startswith("delivery=")
        ]
        for index, name in enumerate(partitions):
            files.move(join(staging_dir, name), join(input_dir, f"{replay_id}-{index}"))
            await_queries(job(warehouse, stream))
    if not partitions:
        await_queries(job(warehouse, stream))
