"""Shared storage utilities, built on the Hadoop FileSystem API to support any URI that Spark can read."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reviewmill.runtime import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch tables are always scanned in full, so writing statistics for data skipping would be wasted work.
_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder path."""
    return "/".join([folder.rstrip("/"), *segments])


class FileStore:
    """File system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the path as a fully qualified URI, so that every reader resolves it to the same location."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the number of files under a folder and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def make_empty_file(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def claim(self, path: str) -> bool:
        """Try to claim a path by creating a marker folder. If rename is atomic, only one concurrent caller gets True.

        A marker file would allow a race, because Hadoop checks for its existence and writes it in separate steps.
        """
        if self.exists(path):
            return False
        token = uuid.uuid4().hex
        self.make_folder(join(f"{path}-{token}", token))
        # If another caller has just created the marker, the rename moves this folder inside it and the token check fails.
        self._fs.rename(self._path(f"{path}-{token}"), self._path(path))
        return self.exists(join(path, token))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remover_of_new(self, folder: str) -> Callable[[], None]:
        """Return a cleanup callback that deletes a folder the caller is about to write. The folder must not exist yet."""
        if self.exists(folder):
            raise FileExistsError(folder)
        return lambda: self._fs.delete(self._path(folder), True)

    def application_folder(self, parent: str) -> str:
        """Create a folder under ``parent`` that is deleted recursively when the application exits."""
        folder = join(parent, f"scratch-{uuid.uuid4().hex}")
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder under ``parent`` that is deleted recursively when the context exits."""
        folder = join(parent, f"scratch-{uuid.uuid4().hex}")
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which must be accessible to every executor.

    This is the session's ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` in the shared folder and yield a DataFrame that reads them until the context exits.

    Unlike caching, this survives executor loss and truncates lineage. ``options`` are passed to the
    Parquet writer.
    """
    root = get_shared_folder(rows.sparkSession)
    with FileStore(rows.sparkSession, root).temporary_folder(root) as folder:
        yield _write_and_read(rows, folder, options)


def materialize_for_application(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``scratch_table``, but keep them until the application exits so lazy results stay valid."""
    root = get_shared_folder(rows.sparkSession)
    return _write_and_read(
        rows, FileStore(rows.sparkSession, root).application_folder(root)
    )


def _write_and_read(
    rows: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    path = join(folder, "rows")
    rows.write.options(**_NO_STATISTICS_OPTIONS, **(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_folder() -> str:
    """Return the URI of a temporary folder that is deleted when this Python process exits."""
    folder = tempfile.mkdtemp(prefix="reviewmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
