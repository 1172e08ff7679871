"""Catalog tables with safe, snapshot-based overwrites on plain file formats."""

from __future__ import annotations

import json
import re
import secrets
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewmill.runtime import create_local_dataframe
from reviewmill.sources.storage import FileStore, join, new_scratch_path

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9_]+")
_SNAPSHOT_PATTERN = re.compile(r"[0-9T]+-[A-Za-z0-9_]+")
_FILE_VIEW_PATTERN = re.compile(r"SELECT .* FROM (?:parquet|orc)\.`(.*)`", re.DOTALL)
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# A job commit publishes all finished task output under this attempt id in the table's folder. The id defaults to 0,
# so unless it is set, an append would also commit the output of a crashed append and duplicate those rows.
_ATTEMPT_ID_OPTION = "mapreduce.job.application.attempt.id"

# A streaming file sink owns its folder and tracks committed files itself. This name sorts before any batch snapshot.
_STREAM_SNAPSHOT = "0-stream"


@dataclass(frozen=True)
class StagedSnapshot:
    """A fully written snapshot that is not visible to readers until it is published."""

    table: str
    folder: str
    schema: StructType


class Warehouse:
    """Manages the tables of one catalog namespace, stored under one root folder.

    Spark's built-in Parquet overwrite deletes the old files first, so a failed job loses the table.
    Here each overwrite writes a new snapshot, ``<location>/<table>/<time>-<run id>``, and the catalog
    entry is repointed once the write completes. The latest complete snapshot is the source of truth,
    even if a session's catalog is stale. Older snapshots are retained; ``superseded`` lists those a
    retention job may delete. Each table should have one writer at a time.

    Changing a catalog table's schema requires dropping it, so it is briefly unavailable. With ``as_views``, tables are
    registered as views over their snapshots and stay available, at the cost of reading the schema from one file on
    each read. Once registered as a view, a table remains a view regardless of the writer's setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        file_format: str = "parquet",
        as_views: bool = False,
    ):
        self.spark = spark
        self.namespace = ".".join(
            _validate_identifier(part) for part in namespace.split(".")
        )
        self.file_format = file_format
        self.as_views = as_views
        self.files = FileStore(spark, location)
        self.location = self.files.qualify(location)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION :folder",
            {"folder": self.location},
        )

    @classmethod
    def fresh(
        cls, spark: SparkSession, prefix: str, as_views: bool = False
    ) -> Warehouse:
        """Create an empty, isolated warehouse in the shared scratch folder, for a run with no fixed target."""
        return cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex}",
            new_scratch_path(spark, prefix),
            as_views=as_views,
        )

    def qualified(self, table: str) -> str:
        """Return the qualified table name, for use in any SQL or DataFrame code in the session."""
        return f"{self.namespace}.{_validate_identifier(table)}"

    def folder(self, name: str) -> str:
        """Return the path of a table's folder, or of a sibling folder for models, checkpoints or other output."""
        return join(self.location, _validate_identifier(name))

    def exists(self, table: str) -> bool:
        """Return whether the table exists, syncing the catalog if another session has created or overwritten it."""
        entry = self._entry(table)
        snapshot = self.snapshot(table)
        if entry is None and snapshot is None:
            return False
        if entry is None or (
            snapshot and _get_linked_snapshot(entry, table) not in (None, snapshot)
        ):
            self.link(table, join(self.folder(table), snapshot))
        return True

    def read(self, table: str) -> DataFrame:
        """Return the table's current rows, including those appended by other sessions and by streams."""
        if not self.exists(table):
            raise LookupError(f"{self.qualified(table)} has not been written yet")
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        run_id: str | None = None,
        take_over: bool = False,
    ) -> Callable[[], None]:
        """Create the table or overwrite its data and schema. ``df`` may be derived from the table itself.

        Raises if a managed table has the same name, unless ``take_over`` is set; its files are kept either way.
        Returns a callback that deletes the new snapshot, for callers that later supersede it.
        """
        if not take_over:
            self._refuse_managed(table)
        path = join(self.folder(table), new_snapshot_name(run_id))
        delete_snapshot = self.files.remover_of_new(path)
        self.write_folder(path, df)
        if take_over:
            self._release_managed(table)
        self.link(table, path, df.schema)
        return delete_snapshot

    def draft(
        self, table: str, df: DataFrame, run_id: str | None = None
    ) -> StagedSnapshot:
        """Stage a snapshot without a success marker. It is treated as abandoned unless it is published."""
        self._refuse_managed(table)
        path = join(self.folder(table), new_snapshot_name(run_id))
        df.write.format(self.file_format).option(_SUCCESS_MARKER_OPTION, False).save(
            path
        )
        return StagedSnapshot(table, path, df.schema)

    def publish(self, staged: StagedSnapshot) -> None:
        """Commit a staged snapshot without moving its files. Raises if a newer snapshot has superseded it."""
        if staged.folder in self.superseded(staged.table):
            raise ValueError(
                f"{self.qualified(staged.table)} has been replaced since this draft was begun"
            )
        self.files.make_empty_file(join(staged.folder, _SUCCESS_MARKER))
        self.link(staged.table, staged.folder, staged.schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Creates the table if it does not exist."""
        if not self.exists(table):
            self.replace(table, df)
            return
        writer = (
            self._conformed(table, df).write.format(self.file_format).mode("append")
        )
        writer.option(_ATTEMPT_ID_OPTION, 1 + secrets.randbelow(2**30)).save(
            self.current_folder(table)
        )
        self.spark.catalog.refreshTable(self.qualified(table))

    def append_once(self, table: str, df: DataFrame, txn_id: str) -> None:
        """Append rows to an existing table, idempotently per ``txn_id``. A retry completes an interrupted append.

        Rows are written to a hidden staging folder inside the table, then moved into place once the write completes.
        """
        snapshot_dir = self.current_folder(table)
        staging_dir = join(snapshot_dir, "_appends", _validate_identifier(txn_id))
        attempts = (
            join(staging_dir, name) for name in self.files.names_in(staging_dir)
        )
        completed_attempt = next(filter(self.is_complete, attempts), None)
        if completed_attempt is None:
            completed_attempt = join(staging_dir, uuid.uuid4().hex)
            self.write_folder(completed_attempt, self._conformed(table, df))
        for name in self.files.names_in(completed_attempt):
            if name.startswith("part-"):
                self.files.move(join(completed_attempt, name), join(snapshot_dir, name))
        self.spark.catalog.refreshTable(self.qualified(table))

    def write_folder(self, path: str, df: DataFrame) -> None:
        """Write rows to a new folder, with the success marker that ``is_complete`` checks for."""
        df.write.format(self.file_format).option(_SUCCESS_MARKER_OPTION, True).save(
            path
        )

    def is_complete(self, path: str) -> bool:
        return self.files.exists(join(path, _SUCCESS_MARKER))

    def create_if_missing(self, table: str, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before its first rows arrive."""
        if not self.exists(table):
            self.replace(table, create_local_dataframe(self.spark, [], schema))

    def stream_folder(self, table: str, schema: StructType) -> str:
        """Register a table for a streaming file sink and return its output path. The sink must be its only writer."""
        if self.snapshot(table) not in (None, _STREAM_SNAPSHOT):
            raise ValueError(
                f"{self.qualified(table)} was written by a batch job; a stream needs a table of its own"
            )
        path = join(self.folder(table), _STREAM_SNAPSHOT)
        self.files.make_folder(path)
        self._refuse_managed(table)
        self._link_table(table, path, schema, self.file_format)
        return path

    def link(
        self,
        table: str,
        path: str,
        schema: StructType | None = None,
        file_format: str | None = None,
    ) -> None:
        """Register existing files under a table name without copying them.

        Readers see either the old files or the new ones.
        """
        self._refuse_managed(table)
        file_format = file_format or self.file_format
        schema = schema or self.spark.read.format(file_format).load(path).schema
        is_view = self.as_views or (self._entry(table) or {}).get("type") == "VIEW"
        (self._link_view if is_view else self._link_table)(
            table, path, schema, file_format
        )

    def snapshot(self, table: str) -> str | None:
        """Return the name of the table's latest complete snapshot. Names sort by write start time."""
        folder = self.folder(table)
        for name in reversed(self.files.names_in(folder)):
            if name == _STREAM_SNAPSHOT or (
                _SNAPSHOT_PATTERN.fullmatch(name)
                and self.is_complete(join(folder, name))
            ):
                return name
        return None

    def current_folder(self, table: str) -> str:
        """Return the current snapshot path to append to. The table must be a batch table of this warehouse."""
        snapshot = self.snapshot(table)
        if snapshot in (None, _STREAM_SNAPSHOT):
            raise ValueError(
                f"{self.qualified(table)} was not stored by a batch job of this warehouse"
            )
        return join(self.folder(table), snapshot)

    def written_by(self, table: str) -> str | None:
        """Return the run id of the table's latest complete snapshot."""
        snapshot = self.snapshot(table)
        return snapshot and snapshot.partition("-")[2]

    def reopen(self, table: str, take_over: bool = False) -> None:
        """Point the catalog entry at the latest complete snapshot, in case its writer stopped before doing so."""
        if take_over:
            self._release_managed(table)
        self.link(table, join(self.folder(table), self.snapshot(table)))

    def superseded(self, table: str) -> list[str]:
        """Return the paths of all snapshots, complete or abandoned, that are older than the current one."""
        current = self.snapshot(table) or ""
        folder = self.folder(table)
        return [
            join(folder, name)
            for name in self.files.names_in(folder)
            if _SNAPSHOT_PATTERN.fullmatch(name) and name < current
        ]

    def _link_table(
        self, table: str, path: str, schema: StructType, file_format: str
    ) -> None:
        name = self.qualified(table)
        entry = self._entry(table)
        same_format = entry is not None and entry.get("provider") == file_format
        if same_format and self._schema(table).simpleString() == schema.simpleString():
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_string_literal(path)}"
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(name, path, file_format, schema)

    def _link_view(
        self, table: str, path: str, schema: StructType, file_format: str
    ) -> None:
        name = self.qualified(table)
        entry = self._entry(table) or {}
        query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {file_format}.{_quote_identifier(path)}"
        if not _FILE_VIEW_PATTERN.fullmatch(query):
            raise ValueError(
                f"a view needs files that hold their own schema, which {file_format} files do not"
            )
        if entry.get("type") != "VIEW":
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE VIEW {name} AS {query}")
        elif _get_location(entry):
            # ALTER VIEW is atomic in the catalog, whereas CREATE OR REPLACE VIEW drops and recreates the view.
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            raise ValueError(f"{name} is a view that something else defined")

    def _entry(self, table: str) -> dict | None:
        """Return the table's catalog metadata, or None if it is not registered."""
        if not self.spark.catalog.tableExists(self.qualified(table)):
            return None
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
            ).collect()[0][0]
        )

    def _schema(self, table: str) -> StructType:
        return self.spark.table(self.qualified(table)).schema

    def _conformed(self, table: str, df: DataFrame) -> DataFrame:
        """Reorder and cast the columns of ``df`` to match the table's schema."""
        schema = self.read(table).schema
        if sorted(map(str.lower, df.columns)) != sorted(map(str.lower, schema.names)):
            raise ValueError(
                f"{self.qualified(table)} has the columns {schema.names}, not {df.columns}"
            )
        return df.to(schema)

    def _is_managed(self, table: str) -> bool:
        return (self._entry(table) or {}).get("type") == "MANAGED"

    def _refuse_managed(self, table: str) -> None:
        if self._is_managed(table):
            raise ValueError(
                f"{self.qualified(table)} is a managed table that something else wrote; take it over first"
            )

    def _release_managed(self, table: str) -> None:
        """Free the name of a managed table. Dropping one deletes its folder, so it is first given an empty one."""
        if self._is_managed(table):
            with self.files.temporary_folder(self.location) as empty_dir:
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(table)} SET LOCATION {_quote_string_literal(empty_dir)}"
                )
                self.spark.sql(f"DROP TABLE {self.qualified(table)}")


def new_snapshot_name(run_id: str | None = None) -> str:
    """Build a snapshot folder name from the current UTC time and the run id."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{_validate_identifier(run_id or uuid.uuid4().hex)}"


def _get_linked_snapshot(entry: dict, table: str) -> str | None:
    """Return the name of the table snapshot a catalog entry points to, or None if it points elsewhere."""
    *_, parent, name = ["", "", *_get_location(entry).rstrip("/").split("/")]
    return name if parent == table and _SNAPSHOT_PATTERN.fullmatch(name) else None


def _get_location(entry: dict) -> str:
    view_match = _FILE_VIEW_PATTERN.fullmatch(entry.get("view_text", ""))
    return view_match[1] if view_match else entry.get("location", "")


def _quote_identifier(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return name
