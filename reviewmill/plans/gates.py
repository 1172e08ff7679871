"""Refresh bronze behind a data quality gate, using the write-audit-publish pattern.

Quality metrics are collected while the rows are written to a staging directory that readers cannot see. A bad batch
is therefore blocked before it replaces a good table, and the check needs no extra scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reviewmill.config import layer_table
from reviewmill.operators.audits import observe_quality
from reviewmill.plans.layers import build_bronze_rows
from reviewmill.runtime import create_local_dataframe, log, run_concurrently
from reviewmill.sources.warehouse import StagedSnapshot, Warehouse

AUDITS_TABLE = "bronze_audits"

_AUDITS_SCHEMA = """
    run_id string, audited_at timestamp, _split string, n_rows bigint, null_labels bigint, empty_reviews bigint,
    rows_before bigint, broken_limits array<string>, published boolean, folder string
"""


@dataclass(frozen=True)
class QualityLimits:
    """Data quality thresholds for a new bronze table. A value equal to its threshold passes."""

    min_rows: int = 1
    max_null_label_percent: float = 5.0
    max_empty_review_percent: float = 5.0
    max_shrink_percent: float = 10.0

    def __post_init__(self) -> None:
        min_rows, *percents = astuple(self)
        if min_rows < 0 or not all(0 <= percent <= 100 for percent in percents):
            raise ValueError(
                "min_rows must not be negative, and percentages must lie between 0 and 100"
            )

    def broken_by(
        self, n_rows: int, null_labels: int, empty_reviews: int, rows_before: int
    ) -> list[str]:
        """Return the names of the violated thresholds. ``rows_before`` is the row count of the table being replaced."""
        is_violated = {
            "min_rows": n_rows < self.min_rows,
            "max_null_label_percent": 100 * null_labels
            > self.max_null_label_percent * n_rows,
            "max_empty_review_percent": 100 * empty_reviews
            > self.max_empty_review_percent * n_rows,
            "max_shrink_percent": 100 * (rows_before - n_rows)
            > self.max_shrink_percent * rows_before,
        }
        return [name for name, violated in is_violated.items() if violated]


@dataclass(frozen=True)
class GatedRefreshResult:
    """Whether the new tables were published, and the rows this run appended to ``bronze_audits``."""

    published: bool
    audits: DataFrame


def refresh_bronze_gated(
    warehouse: Warehouse,
    sources: Mapping[str, str],
    thresholds: QualityLimits = QualityLimits(),
) -> GatedRefreshResult:
    """Replace the bronze tables only if every split meets the quality thresholds.

    ``sources`` maps a split to the qualified name of its raw table. Pass or fail, one row per split is appended to
    ``bronze_audits`` with its counts, its ``broken_limits``, and the ``folder`` where unpublished rows can be
    inspected. A run interrupted between two tables has published only validated rows and is safe to rerun.
    """
    run_id = uuid.uuid4().hex

    def stage_and_audit(split: str) -> tuple[StagedSnapshot, dict]:
        table = layer_table("bronze", split)
        rows_before = warehouse.read(table).count() if warehouse.exists(table) else 0
        df, observation = observe_quality(
            build_bronze_rows(warehouse, split, sources[split])
        )
        snapshot = warehouse.draft(table, df, run_id)
        counts = {**observation.get, "rows_before": rows_before}
        return snapshot, {
            "_split": split,
            **counts,
            "broken_limits": thresholds.broken_by(**counts),
            "folder": snapshot.folder,
        }

    staged = run_concurrently(
        warehouse.spark, [partial(stage_and_audit, split) for split in sources]
    )
    violations = {
        audit["_split"]: audit["broken_limits"]
        for _, audit in staged
        if audit["broken_limits"]
    }
    if violations:
        log.warning(
            "bronze stays as it was, since the new rows break these limits: %s",
            violations,
        )
    else:
        for snapshot, _ in staged:
            warehouse.publish(snapshot)

    run_metadata = {
        "run_id": run_id,
        "audited_at": datetime.now(timezone.utc),
        "published": not violations,
    }
    audits = create_local_dataframe(
        warehouse.spark,
        [run_metadata | audit for _, audit in staged],
        StructType.fromDDL(_AUDITS_SCHEMA),
    )
    warehouse.append(AUDITS_TABLE, audits.coalesce(1))
    return GatedRefreshResult(not violations, audits)
