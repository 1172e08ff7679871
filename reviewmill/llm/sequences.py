"""Write packed pieces as training data: padded sequences in shuffled shards of bounded size.

    write_shards(pack_pieces(split_into_pieces(documents, TextEncoder.from_file())), "/data/sequences")

Best-fit packing numbers sequences from longest pieces to shortest, so a model reading them in that order would see
all long documents first. To avoid this bias, sequences are assigned new, pseudorandom ids.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, transform, xxhash64

from reviewmill.llm.encoding import ID_BYTES
from reviewmill.llm.packing import CAPACITY, END_OF_DOCUMENT, assemble_sequences
from reviewmill.llm.staging import staging, with_struct_fields
from reviewmill.llm.words import to_list_array, make_text_udf, concat_ranges

# About 256 MB of token ids at the default capacity.
SEQUENCES_PER_SHARD = 2**15


def pad_sequences(
    sequences: DataFrame, capacity: int = CAPACITY, pad_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Replace ``ids`` from ``assemble_sequences`` with ``input_ids`` and ``position_ids``, padded to ``capacity``.

    Positions reset to 0 at each piece to mark attention boundaries. Entries from index ``n_tokens`` onward are padding
    with position 0. A sequence longer than ``capacity`` fails the job. No shuffle is required.
    """
    schema = "input_ids array<int>, position_ids array<int>"
    pad_udf = make_text_udf(
        partial(_pad_batch, capacity=capacity, pad_id=pad_id), schema
    )
    return with_struct_fields(
        sequences, pad_udf(col("ids"), col("pieces")["length"])
    ).drop("ids")


def write_shards(
    packed: DataFrame,
    path: str,
    capacity: int = CAPACITY,
    pad_id: int = END_OF_DOCUMENT,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    seed: int = 0,
) -> None:
    """Write the output of ``pack_pieces`` to a new directory as padded sequences.

    Each Parquet file holds about ``sequences_per_shard`` sequences. Shard assignment and row order depend on the seed,
    not on the input partitioning. Token ids are shuffled once, before padding. Empty input produces an empty table.
    """
    if sequences_per_shard < 1:
        raise ValueError("sequences_per_shard must be at least 1")
    n_sequences = packed.agg(F.max("sequence_id") + 1).first()[0] or 1
    # For a fixed seed, this hash is a bijection on 64-bit integers, so sequence ids cannot collide.
    rekeyed = packed.withColumn(
        "sequence_id", xxhash64(lit(seed), col("sequence_id").cast("bigint"))
    )
    sharded = rekeyed.repartition(
        math.ceil(n_sequences / sequences_per_shard), "sequence_id"
    )
    with staging(packed.sparkSession):
        pad_sequences(
            assemble_sequences(sharded).sortWithinPartitions("sequence_id"),
            capacity,
            pad_id,
        ).write.parquet(path)


def unpack_sequences(padded: DataFrame) -> DataFrame:
    """Explode padded sequences into ``doc_id, piece, sequence_id, input_ids`` rows, to trace training data lineage."""
    pieces = padded.select("sequence_id", inline(transform("pieces", _with_input_ids)))
    return pieces.select("doc_id", "piece", "sequence_id", "input_ids")


def _with_input_ids(piece: Column) -> Column:
    return piece.withField(
        "input_ids", F.slice("input_ids", piece["offset"] + 1, piece["length"])
    )


def _pad_batch(
    ids: list[bytes], lengths: pa.Array, capacity: int, pad_id: int
) -> dict[str, pa.Array]:
    n_tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES
    if n_tokens.max() > capacity:
        raise ValueError(
            f"a sequence of {n_tokens.max()} tokens does not fit the capacity of {capacity}"
        )
    token_mask = np.arange(capacity) < n_tokens[:, None]
    piece_lengths = lengths.flatten().to_numpy()
    input_ids = np.full(token_mask.shape, pad_id, np.int32)
    position_ids = np.zeros(token_mask.shape, np.int32)
    input_ids[token_mask] = np.frombuffer(b"".join(ids), f"<u{ID_BYTES}")
    position_ids[token_mask] = concat_ranges(
        np.zeros_like(piece_lengths), piece_lengths
    )
    padded_lengths = np.full(len(ids), capacity)
    return {
        "input_ids": to_list_array(input_ids.ravel(), padded_lengths),
        "position_ids": to_list_array(position_ids.ravel(), padded_lengths),
    }
