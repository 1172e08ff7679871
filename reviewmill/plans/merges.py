"""Incrementally merge newly labelled reviews into a gold table without rebuilding it.

Every batch is first written to the split's write-ahead journal, ``merged_<split>``, which makes it durable: the next
merge completes one that crashed, and a refresh reads the journal along with the raw table.

Raw text cannot be recovered from cleaned text, so each gold table has an internal key table with the hashes of its
raw pairs, seeded from bronze by the first merge. It is bucketed by hash, and batches of any size are checked against it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewmill.config import LAYERS, layer_table
from reviewmill.operators.layers import (
    RAW_PAIR_COLUMNS,
    clean_reviews,
    drop_blank_text,
    drop_unlabelled,
    raw_to_gold,
    to_bronze,
    to_gold,
)
from reviewmill.operators.merge import hash_raw_pair, unseen
from reviewmill.runtime import cached, session_settings
from reviewmill.sources.storage import join
from reviewmill.sources.warehouse import Warehouse, new_snapshot_name

RAW_KEY = "_raw_key"

# Compact the key table when the average bucket exceeds twice KEYS_PER_BUCKET keys or MAX_FILES_PER_BUCKET files.
KEYS_PER_BUCKET = 4_000_000
MAX_FILES_PER_BUCKET = 32
_STORED_KEY_BYTES = 36

_JOURNAL_SCHEMA = "review string, label bigint"
_SEEDED_MARKER = "_seeded"

# Spark otherwise disables bucketed scans when no join needs them, which prevents bucket pruning.
_FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}

# Run id of a gold table that a merge created empty, with no upstream bronze table.
_CREATED_BY_MERGE = "first_merge"


@dataclass(frozen=True)
class KeyTable:
    """A bucketed table of hash keys. It is used as a set, so duplicates left by a crashed merge are harmless."""

    name: str
    buckets: int

    def add(self, df: DataFrame) -> None:
        """Append keys, repartitioning so that each bucket is written by one task and gains one file."""
        df.select(RAW_KEY).repartition(self.buckets, RAW_KEY).write.insertInto(
            self.name
        )


def merge_into_gold(warehouse: Warehouse, raw: DataFrame, split: str) -> None:
    """Insert new raw pairs into the split's gold table, leaving existing rows unchanged.

    The first merge creates the table if ``refresh_layers`` has not built it. The merge is idempotent: replaying a
    fully or partially merged batch inserts only the missing rows.
    """
    pairs = (
        _filter_valid_pairs(raw)
        .select(col("review").cast("string"), col("label").cast("bigint"))
        .distinct()
    )
    table = layer_table("gold", split)
    if not warehouse.exists(table):
        warehouse.replace(
            table, raw_to_gold(pairs.limit(0), split), run_id=_CREATED_BY_MERGE
        )
    with stored_keys(warehouse, split) as key_table:
        _apply_pending_batches(warehouse, split, key_table)
        warehouse.write_folder(
            join(_get_journal_dir(warehouse, split), new_snapshot_name()), pairs
        )
        _apply_pending_batches(warehouse, split, key_table)


def read_merged_pairs(warehouse: Warehouse, split: str) -> DataFrame | None:
    """Return the distinct raw pairs ever merged into the split, or None if there has been no merge."""
    batches = _list_journal_batches(warehouse, split)
    return (
        _read_journal_batches(warehouse, split, batches).distinct() if batches else None
    )


@contextmanager
def stored_keys(warehouse: Warehouse, split: str) -> Iterator[KeyTable]:
    """Yield the key table holding the hashes of the raw pairs in the split's gold table.

    If its buckets are oversized or have too many small files, it is first compacted to one sorted file per bucket.
    The new generation is used only once it is complete, so a crash leaves the previous one active.
    """
    with ExitStack() as stack:
        if generations := _list_key_generations(warehouse, split):
            key_table = stack.enter_context(_open_key_table(warehouse, generations[-1]))
            keys_df = warehouse.spark.table(key_table.name)
            is_reusable = not _needs_compaction(
                warehouse, generations[-1], key_table.buckets
            )
        else:
            keys_df, is_reusable = (
                _filter_valid_pairs(_read_seed_rows(warehouse, split)).select(
                    hash_raw_pair().alias(RAW_KEY)
                ),
                False,
            )
        if not is_reusable:
            num_buckets = max(
                warehouse.spark.sparkContext.defaultParallelism,
                keys_df.count() // KEYS_PER_BUCKET,
            )
            folder = join(
                _get_keys_dir(warehouse, split),
                f"{num_buckets}-{uuid.uuid4().hex}-{new_snapshot_name('keys')}",
            )
            warehouse.files.make_folder(folder)
            key_table = stack.enter_context(_open_key_table(warehouse, folder))
            key_table.add(keys_df.distinct())
            warehouse.files.make_folder(join(folder, _SEEDED_MARKER))
        with session_settings(warehouse.spark, _FORCE_BUCKETED_SCAN_CONF):
            yield key_table


def list_superseded_key_dirs(warehouse: Warehouse, split: str) -> list[str]:
    """List the key directories superseded by compaction, oldest first, for a retention job to delete."""
    return (
        _list_key_generations(warehouse, split)[:-1]
        if warehouse.snapshot(layer_table("gold", split))
        else []
    )


def _get_keys_dir(warehouse: Warehouse, split: str) -> str:
    return join(warehouse.current_folder(layer_table("gold", split)), "_keys")


def _list_key_generations(warehouse: Warehouse, split: str) -> list[str]:
    """List the fully written key directories, oldest first. Each is named ``<buckets>-<id>-<time>``."""
    keys_dir = _get_keys_dir(warehouse, split)
    names = sorted(
        warehouse.files.names_in(keys_dir), key=lambda name: name.split("-")[2:]
    )
    return [
        join(keys_dir, name)
        for name in names
        if warehouse.files.exists(join(keys_dir, name, _SEEDED_MARKER))
    ]


@contextmanager
def _open_key_table(warehouse: Warehouse, folder: str) -> Iterator[KeyTable]:
    """Temporarily register a key directory as an external table, since Spark reads bucketing from the catalog."""
    key_table = KeyTable(
        warehouse.qualified(f"keys_{uuid.uuid4().hex}"),
        int(folder.rpartition("/")[2].partition("-")[0]),
    )
    bucket_spec = f"CLUSTERED BY ({RAW_KEY}) SORTED BY ({RAW_KEY}) INTO {key_table.buckets} BUCKETS"
    table_spec = f"({RAW_KEY} binary) USING parquet {bucket_spec}"
    warehouse.spark.sql(
        f"CREATE TABLE {key_table.name} {table_spec} LOCATION :path", {"path": folder}
    )
    try:
        yield key_table
    finally:
        warehouse.spark.sql(f"DROP TABLE {key_table.name}")


def _needs_compaction(warehouse: Warehouse, folder: str, num_buckets: int) -> bool:
    """Check the file count and size limits. Hashes do not compress, so size gives the key count without a Spark job."""
    n_files, n_bytes = warehouse.files.usage(folder)
    return (
        n_files > MAX_FILES_PER_BUCKET * num_buckets
        or n_bytes > 2 * KEYS_PER_BUCKET * _STORED_KEY_BYTES * num_buckets
    )


def _read_seed_rows(warehouse: Warehouse, split: str) -> DataFrame:
    """Read the raw rows from which the gold table was built."""
    bronze, silver, gold = (
        warehouse.snapshot(layer_table(layer, split)) for layer in LAYERS
    )
    if warehouse.written_by(layer_table("gold", split)) == _CREATED_BY_MERGE:
        return warehouse.read(layer_table("gold", split)).limit(0)
    if not (bronze and silver and bronze < silver < gold):
        raise ValueError(
            f"the raw texts of {layer_table('gold', split)} are unknown; refresh all layers first"
        )
    return warehouse.read(layer_table("bronze", split))


def _apply_pending_batches(
    warehouse: Warehouse, split: str, key_table: KeyTable
) -> None:
    """Apply pending journal batches to the gold table. Every step is idempotent."""
    table = layer_table("gold", split)
    markers_dir = join(warehouse.current_folder(table), "_merged")
    last_applied = max(warehouse.files.names_in(markers_dir), default="")
    pending_batches = [
        batch
        for batch in _list_journal_batches(warehouse, split)
        if batch > last_applied
    ]
    if not pending_batches:
        return
    pairs = _read_journal_batches(warehouse, split, pending_batches)
    pairs = (pairs.distinct() if len(pending_batches) > 1 else pairs).withColumn(
        RAW_KEY, hash_raw_pair()
    )
    with cached(
        unseen(pairs, warehouse.spark.table(key_table.name), RAW_KEY)
    ) as new_pairs:
        if new_pairs.count():
            warehouse.append_once(
                table,
                to_gold(clean_reviews(to_bronze(new_pairs, split))),
                pending_batches[-1].replace("-", "_"),
            )
            key_table.add(new_pairs)
    warehouse.files.make_folder(join(markers_dir, pending_batches[-1]))


def _filter_valid_pairs(raw: DataFrame) -> DataFrame:
    return drop_unlabelled(drop_blank_text(raw.select(*RAW_PAIR_COLUMNS)))


def _get_journal_dir(warehouse: Warehouse, split: str) -> str:
    return warehouse.folder(f"merged_{split}")


def _list_journal_batches(warehouse: Warehouse, split: str) -> list[str]:
    journal_dir = _get_journal_dir(warehouse, split)
    return [
        name
        for name in warehouse.files.names_in(journal_dir)
        if warehouse.is_complete(join(journal_dir, name))
    ]


def _read_journal_batches(
    warehouse: Warehouse, split: str, batches: list[str]
) -> DataFrame:
    paths = [join(_get_journal_dir(warehouse, split), batch) for batch in batches]
    return (
        warehouse.spark.read.format(warehouse.file_format)
        .schema(_JOURNAL_SCHEMA)
        .load(paths)
    )
