"""State store configuration and stateful deduplication for streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewmill.runtime import is_local, session_settings

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables RocksDB, for starting queries whose state grows with the data."""
    return session_settings(spark, _ROCKSDB_SETTINGS)


def use_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that sets the shuffle partition count, for starting any stateful query.

    Each partition costs a commit per batch for the life of the checkpoint, so local mode is capped at one per core.
    """
    configured = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    num_partitions = (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )
    return session_settings(spark, {_SHUFFLE_PARTITIONS: str(num_partitions)})


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream without a watermark, storing only keys. Rows with equal keys must be identical."""

    # A streaming ``dropDuplicates`` has no map-side step, so a burst of retries would all be shuffled to one
    # task. No built-in can deduplicate a stream before the shuffle, so use Arrow on each record batch.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(key_columns)
    )
