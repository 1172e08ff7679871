"""Anti-join a batch against a much larger table to find its new rows."""

from __future__ import annotations

from functools import reduce
from heapq import nlargest
from itertools import batched, chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    sha2,
    unhex,
    width_bucket,
)

# Maximum number of fixed-size keys to broadcast, which amounts to tens of megabytes per executor.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum number of keys to push down to the scan as an IN filter.
MAX_IN_LIST_KEYS = 256

# For integer keys, the maximum number of range filters on the scan and the histogram bins used to choose them.
MAX_KEY_RANGES = 16
_NUM_RANGE_BINS = 4096


def hash_raw_pair() -> Column:
    """Return the SHA-256 digest of the raw label and text, a 32-byte key that identifies the pair after cleaning."""
    return unhex(
        sha2(concat(col("label").cast("string"), lit(":"), col("review")), 256)
    )


def unseen(
    batch_df: DataFrame,
    target_df: DataFrame,
    key: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``target_df``. Keys must be unique on both sides.

    Only the target's key column is read, filtered to the batch's key ranges. This skips most files when IDs increase
    over time, even with a few late arrivals. Hash keys do not benefit from range filters, but a small set of keys
    still allows bucket pruning. A small batch needs no shuffle: its keys are broadcast for a semi join with the target,
    and the matches, which cannot outnumber them, are broadcast for the anti join. A large batch is shuffled, as are the
    target keys unless they are bucketed. The batch is evaluated first to compute statistics, so it should be persisted.
    """
    n_rows, min_key, max_key = batch_df.agg(count("*"), F.min(key), F.max(key)).first()
    if n_rows == 0:
        return batch_df
    has_wide_gaps = isinstance(min_key, int) and max_key - min_key > 2 * n_rows
    key_ranges = (
        _compute_key_ranges(batch_df, key, min_key, max_key)
        if has_wide_gaps
        else [(min_key, max_key)]
    )
    existing_keys_df = target_df.select(key).filter(
        reduce(or_, (col(key).between(*map(lit, bounds)) for bounds in key_ranges))
    )
    if n_rows <= MAX_IN_LIST_KEYS:
        existing_keys_df = existing_keys_df.filter(
            col(key).isin([row[0] for row in batch_df.select(key).collect()])
        )
    if n_rows <= max_broadcast_keys:
        existing_keys_df = broadcast(
            existing_keys_df.join(broadcast(batch_df.select(key)), key, "left_semi")
        )
    return batch_df.join(existing_keys_df, key, "left_anti").select(*batch_df.columns)


def _compute_key_ranges(
    batch_df: DataFrame, key: str, min_key: int, max_key: int
) -> list[tuple[int, int]]:
    """Cover the batch's integer keys with up to ``MAX_KEY_RANGES`` ranges, split at the widest gaps between bins."""
    bin_index = width_bucket(key, lit(min_key), lit(max_key), _NUM_RANGE_BINS)
    bin_bounds_df = (
        batch_df.filter(col(key).isNotNull())
        .groupBy(bin_index)
        .agg(F.min(key), F.max(key))
    )
    starts, ends = zip(*sorted(row[1:] for row in bin_bounds_df.collect()))
    gaps = sorted(
        nlargest(
            MAX_KEY_RANGES - 1, zip(ends, starts[1:]), key=lambda gap: gap[1] - gap[0]
        )
    )
    return list(batched([min_key, *chain.from_iterable(gaps), max_key], 2))
