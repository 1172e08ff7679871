"""Streaming file sources that read from directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reviewmill.sources.csv_files import load_whole_files

# A backlog is processed in micro-batches of this size, which bounds each shuffle and each cached batch.
MAX_BATCH_BYTES = 64 * 2**30

# Maximum number of files per micro-batch for streams of file paths.
MAX_BATCH_FILES = 1000

# Spark would otherwise skip a file whose modification time is a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the rows of all Parquet files in a directory and its subdirectories."""
    return (
        _create_stream_reader(spark, max_batch_bytes).schema(schema).parquet(directory)
    )


def read_upload_stream(
    spark: SparkSession, directory: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream ``upload_id, split_name, content`` for each CSV file under a directory, as in ``read_uploads``."""
    return load_whole_files(_create_stream_reader(spark, max_batch_bytes), directory)


def read_path_stream(
    spark: SparkSession, directory: str, max_batch_files: int = MAX_BATCH_FILES
) -> DataFrame:
    """Stream the ``path`` of each non-empty file under a directory without opening the files."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    options = {"maxFileAge": _UNLIMITED_FILE_AGE, "maxFilesPerTrigger": max_batch_files}
    return reader.load(directory, recursiveFileLookup=True, **options).select("path")


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return session settings that stop Spark from launching one listing task per file for many small files."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def _create_stream_reader(
    spark: SparkSession, max_batch_bytes: int
) -> DataStreamReader:
    options = {"maxFileAge": _UNLIMITED_FILE_AGE, "maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.options(recursiveFileLookup=True, **options)
