"""Restart-safe streaming sinks for warehouse tables."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewmill.runtime import cached, run_concurrently
from reviewmill.sources.storage import join
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming.state import use_state_partitions

Trigger = Mapping[str, bool | str]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})
POLL_SECONDS = 1

# Number of snapshots a streaming aggregate retains, so that in-flight reads of an older one can finish.
KEPT_VERSIONS = 4


def append_to_table(
    warehouse: Warehouse, table: str, df: DataFrame, trigger: Trigger
) -> StreamingQuery:
    """Append every row exactly once. Spark's file sink hides the files of uncommitted batches from readers."""
    folder = warehouse.stream_folder(table, df.schema)
    return (
        _create_stream_writer(warehouse, table, df, trigger)
        .format(warehouse.file_format)
        .start(folder)
    )


def append_to_tables(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    route: Callable[[DataFrame], Mapping[str, DataFrame]],
    trigger: Trigger,
) -> StreamingQuery:
    """Compute each batch once, split it with ``route``, and append each output to its table exactly once."""
    for table, routed_df in route(df).items():
        warehouse.create_if_missing(table, routed_df.schema)

    def append_batch(batch_df: DataFrame, _batch_id: int, txn_id: str) -> None:
        with cached(batch_df):
            batch_df.count()
            append_tasks = [
                partial(warehouse.append_once, *output, txn_id)
                for output in route(batch_df).items()
            ]
            run_concurrently(batch_df.sparkSession, append_tasks)

    return write_batches(warehouse, name, df, append_batch, trigger)


def write_batches(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_fn: Callable[[DataFrame, int, str], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``write_fn`` with each batch, its id, and an ``append_once`` transaction id that is stable on replay."""
    stream_id = _get_stream_id(warehouse, name)
    writer = _create_stream_writer(warehouse, name, df, trigger)
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_fn(
            batch_df, batch_id, f"{stream_id}_{batch_id}"
        )
    ).start()


def publish_aggregates(
    warehouse: Warehouse, table: str, agg_df: DataFrame, trigger: Trigger
) -> StreamingQuery:
    """Overwrite the table with a streaming aggregate after each batch. It must be small, e.g. one row per hour or day.

    Of the snapshots written by this run of the query, only the latest ``KEPT_VERSIONS`` are retained.
    """
    warehouse.create_if_missing(table, agg_df.schema)
    cleanup_callbacks = deque()

    def publish(batch_df: DataFrame, _batch_id: int) -> None:
        cleanup_callbacks.append(warehouse.replace(table, batch_df.repartition(1)))
        if len(cleanup_callbacks) > KEPT_VERSIONS:
            cleanup_callbacks.popleft()()

    with use_state_partitions(agg_df.sparkSession):
        return (
            _create_stream_writer(warehouse, table, agg_df, trigger)
            .outputMode("complete")
            .foreachBatch(publish)
            .start()
        )


def merge_batches(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``merge_fn`` with each batch. It must be idempotent, since a batch may be replayed."""
    return (
        _create_stream_writer(warehouse, table, df, trigger)
        .foreachBatch(lambda batch_df, _batch_id: merge_fn(batch_df))
        .start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, the others are stopped too."""
    running = deque(queries)
    try:
        while running:
            if running[0].awaitTermination(POLL_SECONDS):
                running.popleft()
            else:
                running.rotate()
    finally:
        for query in queries:
            query.stop()


def get_checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    return join(warehouse.folder("checkpoints"), name)


def _get_stream_id(warehouse: Warehouse, name: str) -> str:
    """Get or create an id unique to the checkpoint, since batch ids restart from 0 with a new checkpoint."""
    folder = join(get_checkpoint_folder(warehouse, name), "stream_id")
    if not warehouse.files.names_in(folder):
        warehouse.files.make_folder(join(folder, uuid.uuid4().hex))
    return warehouse.files.names_in(folder)[0]


def _create_stream_writer(
    warehouse: Warehouse, table: str, df: DataFrame, trigger: Trigger
) -> DataStreamWriter:
    return (
        df.writeStream.queryName(warehouse.qualified(table))
        .option("checkpointLocation", get_checkpoint_folder(warehouse, table))
        .trigger(**trigger)
    )
