"""Vectorized feature hashing and term weighting for jobs that make several passes over a large table.

A *slot* is a hashed feature index. Slots match those produced by ``tokenize``, ``remove_stop_words`` and MLlib's
``HashingTF``, but each distinct token is hashed once per batch rather than once per occurrence. A text's *packed slots*
are a single binary value holding the slot of each token as a 32-bit integer, in ascending order. This format is much
cheaper to store and read than a vector.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lower

from reviewmill.functions.text import WHITESPACE_CHARACTERS

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOT_BYTES = 4

_SEED = 42
_UINT32_MASK = 0xFFFFFFFF
_WHITESPACE_TO_SPACE = bytes.maketrans(
    WHITESPACE_CHARACTERS.encode(), b" " * len(WHITESPACE_CHARACTERS)
)

# Vectorized hashing is only worth its overhead while more than this many tokens have bytes left to hash.
_MIN_VECTORIZED_TOKENS = 16

# Partial sums are merged in chunks of this many values, so that no single task has to merge the full arrays.
_CHUNK_SIZE = 16384


def packed_slots(text: Column, stop_words: Sequence[str], num_features: int) -> Column:
    """Hash a text's tokens into packed slots, excluding stop words. A null text yields no slots."""

    def hash_and_pack(texts: pa.Array) -> pa.Array:
        offsets, slots = _hash_texts(texts, stop_words, num_features)
        buffers = [None, pa.py_buffer(offsets * SLOT_BYTES), pa.py_buffer(slots)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    return arrow_udf(hash_and_pack, "binary")(lower(text))


def weighted_counts(
    packed: Column, num_features: int, slots: np.ndarray, weights: np.ndarray
) -> Column:
    """Return a sparse vector of count times weight, with one dimension per entry of ``slots`` (sorted ascending)."""

    def apply_weights(batch: pa.Array) -> pa.Array:
        offsets, batch_slots, counts = _count_slots_per_row(*_unpack_slots(batch))
        indices = np.full(num_features, -1, np.int32)
        indices[slots] = np.arange(len(slots))
        indices = indices.take(batch_slots)
        is_selected = indices >= 0
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_selected), offsets)
        indices = indices[is_selected]
        return _build_sparse_vectors(
            max(len(slots), 1),
            offsets,
            indices,
            counts[is_selected] * weights.take(indices),
        )

    return arrow_udf(apply_weights, VectorUDT())(packed)


def slot_counts(packed: Column, num_features: int) -> Column:
    """Convert packed slots to a sparse term-frequency vector."""

    def count_slots(batch: pa.Array) -> pa.Array:
        return _build_sparse_vectors(
            num_features, *_count_slots_per_row(*_unpack_slots(batch))
        )

    return arrow_udf(count_slots, VectorUDT())(packed)


def weighted_count_sum(
    packed: Column, num_features: int, slots: np.ndarray, weights: np.ndarray
) -> Column:
    """Return the weighted sum of the counts of ``slots``, accumulated in slot order to match ``value_sum`` exactly."""

    def sum_weighted_counts(batch: pa.Array) -> pa.Array:
        offsets, batch_slots, counts = _count_slots_per_row(*_unpack_slots(batch))
        dense_weights = np.zeros(num_features)
        dense_weights[slots] = weights
        return pa.array(
            np.bincount(
                _offsets_to_row_indices(offsets),
                counts * dense_weights.take(batch_slots),
                len(batch),
            ),
            pa.float64(),
        )

    return arrow_udf(sum_weighted_counts, "double")(packed)


def compute_count_moments(
    df: DataFrame, num_features: int, slots: np.ndarray
) -> np.ndarray:
    """Return the sum and sum of squares of the per-row counts of each of ``slots`` in the packed ``slots`` column."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((2, num_features))
        for batch in batches:
            _, batch_slots, counts = _count_slots_per_row(
                *_unpack_slots(batch["slots"])
            )
            sums += [
                np.bincount(batch_slots, counts**power, num_features)
                for power in (1, 2)
            ]
        return sums[:, slots]

    return _sum_over_partitions(df.select("slots"), aggregate_partition).reshape(
        2, len(slots)
    )


def compute_log_loss_sums(
    df: DataFrame, num_features: int, slots: np.ndarray, models: np.ndarray
) -> np.ndarray:
    """Return each model's log-loss gradient followed by its loss, summed over the rows of ``df``.

    ``df`` needs ``label_idx`` and packed ``slots`` columns. Each row of ``models`` holds one coefficient for the count
    of each of ``slots``, followed by the intercept.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast((slots, models))

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        slots, models = broadcast_params.value
        weights = np.zeros((len(models), num_features))
        sums = np.zeros((len(models), num_features + 2))
        weights[:, slots] = models[:, :-1]
        for batch in batches:
            offsets, batch_slots = _unpack_slots(batch["slots"])
            batch_slots = batch_slots.astype(np.intp)
            lengths = np.diff(offsets)
            labels = batch["label_idx"].to_numpy()
            nonempty_rows = np.flatnonzero(lengths)
            for model_weights, intercept, model_sums in zip(
                weights, models[:, -1], sums
            ):
                margins = np.full(len(labels), intercept)
                margins[nonempty_rows] += np.add.reduceat(
                    model_weights.take(batch_slots), offsets[nonempty_rows]
                )
                softplus = np.logaddexp(0, margins)
                errors = np.exp(margins - softplus) - labels
                np.add.at(model_sums, batch_slots, np.repeat(errors, lengths))
                model_sums[-2:] += errors.sum(), (softplus - labels * margins).sum()
        return sums[:, np.append(slots, [-2, -1])]

    try:
        return _sum_over_partitions(
            df.select("label_idx", "slots"), aggregate_partition
        ).reshape(len(models), -1)
    finally:
        broadcast_params.destroy()


def _sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the flattened results element-wise, in partition order."""
    schema = "piece bigint, task bigint, sums binary"

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = partition_fn(batches).ravel()
        partition_id = TaskContext.get().partitionId()
        for start in range(0, len(sums), _CHUNK_SIZE):
            yield pa.record_batch(
                {
                    "piece": [start],
                    "task": [partition_id],
                    "sums": [sums[start : start + _CHUNK_SIZE].tobytes()],
                }
            )

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("task")
        total = sum(np.frombuffer(sums.as_buffer()) for sums in chunks["sums"])
        return chunks.slice(0, 1).set_column(2, "sums", pa.array([total.tobytes()]))

    merged = (
        df.mapInArrow(emit_chunks, schema)
        .groupBy("piece")
        .applyInArrow(merge_chunks, schema)
        .toArrow()
    )
    return np.frombuffer(b"".join(merged.sort_by("piece")["sums"].to_pylist()))


def _hash_texts(
    texts: pa.Array, stop_words: Sequence[str], num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize and hash already lower-cased texts, returning the row offsets and the flattened slots."""
    offsets, data = _get_offsets_and_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_WHITESPACE_TO_SPACE)),
    ]
    trimmed = pc.ascii_rtrim(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers), " "
    )
    has_tokens = pc.if_else(pc.equal(texts, ""), True, pc.not_equal(trimmed, ""))
    tokens = pc.split_pattern(pc.if_else(has_tokens, trimmed, None), " ")
    encoded_tokens = tokens.flatten().dictionary_encode()

    slots = _murmur3(encoded_tokens.dictionary) % np.int32(num_features)
    is_stop_word = pc.is_in(
        encoded_tokens.dictionary, pa.array(stop_words, pa.large_string())
    )
    slots[is_stop_word.to_numpy(zero_copy_only=False)] = -1
    slots = slots.take(encoded_tokens.indices.to_numpy())
    valid_indices = np.flatnonzero(slots >= 0)
    offsets = np.searchsorted(valid_indices, tokens.offsets.to_numpy())
    return offsets, np.sort(
        _offsets_to_row_indices(offsets) << 32 | slots.take(valid_indices)
    ).astype("<i4")


def _murmur3(tokens: pa.Array) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each token's UTF-8 bytes."""
    offsets, data = _get_offsets_and_bytes(tokens)
    starts, lengths = offsets[:-1], np.diff(offsets)
    blocks = np.ndarray(len(data) + 1, "<u4", data.tobytes() + bytes(4), strides=(1,))

    def mix_k1(k1):
        k1 = k1 * 0xCC9E2D51
        return (k1 << 15 | k1 >> 17) * 0x1B873593

    def mix_h1(h1, k1):
        h1 = h1 ^ k1
        return ((h1 << 13 | h1 >> 19) * 5 + 0xE6546B64) & _UINT32_MASK

    hashes = np.full(len(tokens), _SEED, np.uint32)
    bytes_hashed = 0
    pending = np.flatnonzero(lengths >= 4)
    while len(pending) > _MIN_VECTORIZED_TOKENS:
        hashes[pending] = mix_h1(
            hashes[pending], mix_k1(blocks[starts[pending] + bytes_hashed])
        )
        bytes_hashed += 4
        pending = pending[lengths[pending] >= bytes_hashed + 4]
    for token_idx in pending:
        h1 = int(hashes[token_idx])
        for k1 in mix_k1(
            blocks[starts[token_idx] + bytes_hashed : offsets[token_idx + 1] - 3 : 4]
        ).tolist():
            h1 = mix_h1(h1, k1)
        hashes[token_idx] = h1

    tails = blocks[offsets[1:] - lengths % 4] & ((1 << 8 * (lengths % 4)) - 1).astype(
        np.uint32
    )
    hashes ^= mix_k1(tails) ^ lengths.astype(np.uint32)
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return (hashes ^ hashes >> 16).view(np.int32)


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to 0, and the data buffer of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _unpack_slots(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = _get_offsets_and_bytes(packed)
    return offsets // SLOT_BYTES, data.view("<i4")


def _count_slots_per_row(
    offsets: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode each row's sorted slots, returning the row offsets, distinct slots and their counts."""
    is_run_start = np.ones(len(slots) + 1, bool)
    np.not_equal(slots[1:], slots[:-1], out=is_run_start[1:-1])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        np.searchsorted(run_starts, offsets),
        slots.take(run_starts[:-1]),
        np.diff(run_starts),
    )


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each entry."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _build_sparse_vectors(
    size: int, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Build sparse MLlib vectors in the ``VectorUDT`` struct layout."""
    n_rows = len(offsets) - 1
    offsets = offsets.astype(np.int32)
    fields = {
        "type": pa.array(np.zeros(n_rows, np.int8)),
        "size": pa.array(np.full(n_rows, size, np.int32)),
        "indices": pa.ListArray.from_arrays(offsets, indices),
        "values": pa.ListArray.from_arrays(
            offsets, values.astype(np.float64, copy=False)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
