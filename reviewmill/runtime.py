"""Helpers for Spark sessions, concurrent actions and job reports."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger("reviewmill")

MAX_CONCURRENT_ACTIONS = 8
PAGE_ROWS = 50
REPORT_CELL_WIDTH = 60

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Text processing costs far more CPU per byte than AQE assumes, so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("reviewmill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@dataclass
class _ConfOverride:
    """A config override held by one or more active ``session_settings`` contexts."""

    value: str
    before: str | None
    threads: list[int]


_conf_overrides: dict[tuple[SparkSession, str], _ConfOverride] = {}
_conf_overrides_changed = threading.Condition()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Contexts in different threads may overlap. Those that request the same value share the override, and the last
    to exit restores the setting. A context that requests a conflicting value blocks until they have all exited.
    """
    thread_id = threading.get_ident()

    def get_conflicts() -> list[_ConfOverride]:
        candidates = (
            (_conf_overrides.get((spark, key)), value)
            for key, value in settings.items()
        )
        return [
            override
            for override, value in candidates
            if override and override.value != value
        ]

    with _conf_overrides_changed:
        if any(thread_id in override.threads for override in get_conflicts()):
            raise RuntimeError(
                f"an enclosing block holds other values for {', '.join(settings)}"
            )
        _conf_overrides_changed.wait_for(lambda: not get_conflicts())
        for key, value in settings.items():
            if (spark, key) not in _conf_overrides:
                previous_value = spark.conf.get(key, None)
                spark.conf.set(key, value)
                _conf_overrides[spark, key] = _ConfOverride(value, previous_value, [])
            _conf_overrides[spark, key].threads.append(thread_id)
    try:
        yield
    finally:
        with _conf_overrides_changed:
            for key in settings:
                _release_conf_override(spark, key, thread_id)
            _conf_overrides_changed.notify_all()


def _release_conf_override(spark: SparkSession, key: str, thread_id: int) -> None:
    override = _conf_overrides[spark, key]
    override.threads.remove(thread_id)
    if override.threads:
        return
    del _conf_overrides[spark, key]
    if override.before is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, override.before)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    # Without this, a small batch keeps all its shuffle partitions and writes one tiny file per partition.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def copy_to_new_session(rows: DataFrame) -> DataFrame:
    """Return the DataFrame in a new session with the same config, isolating its execution from the caller's session."""
    spark = rows.sparkSession
    new_session = rows.sparkSession.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A builder can leave application-level settings in a running session, and those cannot be set per session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. An exception is raised only after every action has finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def report(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, list[Row]]:
    """Collect aggregate or sample DataFrames, log them at INFO level and return their rows keyed by title."""
    results = run_concurrently(spark, [df.collect for df in tables.values()])
    for (title, df), rows in zip(tables.items(), results):
        log.info("%s\n%s", title, _format_table(df.columns, rows))
    return dict(zip(tables, results))


def log_all_rows(title: str, df: DataFrame) -> None:
    """Log every row of a DataFrame of any size in pages, fetching one partition at a time to the driver."""
    log.info("%s", title)
    for page in batched(df.toLocalIterator(), PAGE_ROWS):
        log.info("%s", _format_table(df.columns, page))


def _format_table(columns: Sequence[str], rows: Sequence[Row]) -> str:
    lines = [list(columns)] + [[_cell(value) for value in row] for row in rows]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)


def _cell(value: Any) -> str:
    text = " ".join(str(value).split())
    return (
        text
        if len(text) <= REPORT_CELL_WIDTH
        else text[: REPORT_CELL_WIDTH - 3] + "..."
    )
