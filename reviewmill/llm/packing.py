"""Pack tokenized documents into training sequences with little padding and no needless splits (Ding et al., 2024).

Best-fit decreasing bin packing takes pieces longest first and puts each in the fullest sequence that can hold it.
Done per piece, this is a sequential loop over the corpus. But pieces of equal length are interchangeable, as are
sequences with equal remaining capacity, so the same packing can be computed from the length histogram by allocating
whole ranges of sequences at a time. The plan's size depends only on the capacity. Each piece is then joined to its
slot by its rank among pieces of the same length.

    sequences = assemble_sequences(pack_pieces(split_into_pieces(documents, TextEncoder.from_file())))
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reviewmill.llm.encoding import ID_BYTES, TextEncoder, ids_to_bytes
from reviewmill.llm.ranking import add_global_row_number
from reviewmill.llm.staging import unique_column_name, with_struct_fields
from reviewmill.llm.words import to_list_array, make_text_udf
from reviewmill.runtime import create_local_dataframe

CAPACITY = 2048
END_OF_DOCUMENT = 0

# Each length splits off at most three sequence ranges, and a range holds under sqrt(2 * capacity) distinct lengths.
# So a plan has under 400,000 rows at the default capacity, and usually a few thousand. Larger plans are not broadcast.
MAX_BROADCAST_SLOTS = 2**19

_PIECE_FIELDS = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}


class SlotAllocation(NamedTuple):
    """Placement of ``n_pieces`` pieces of one ``length``, with ranks starting at ``first_rank``.

    Each sequence from ``first_sequence`` onward holds ``per_sequence`` of them, contiguously from ``offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def split_into_pieces(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per piece, splitting only above ``capacity``.

    All pieces of a split document except the first are full. ``text`` is replaced by ``piece`` (0-based index),
    ``start`` (token offset in the document), ``length``, and ``ids`` (serialized by ``encoding.ids_to_bytes``).

    Null or empty text yields one piece containing only ``end_id``. Long texts are not truncated, null ids are
    allowed, and each duplicate row counts as a separate document.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    pieces_col = unique_column_name(documents.columns, "pieces")
    fields_ddl = ", ".join(
        f"{field}: {data_type}" for field, data_type in _PIECE_FIELDS.items()
    )
    split_texts = partial(_pieces, encoder=encoder, capacity=capacity, end_id=end_id)
    with_pieces = documents.withColumn(
        pieces_col,
        make_text_udf(split_texts, f"pieces array<struct<{fields_ddl}>>")(col("text")),
    ).drop("text")
    return with_struct_fields(
        with_pieces.withColumn(pieces_col, explode(col(pieces_col)["pieces"])),
        col(pieces_col),
    ).drop(pieces_col)


def plan_slots(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> list[SlotAllocation]:
    """Compute a best-fit decreasing packing from the piece count per length. Sequence ids start at 0."""
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length between 1 and {capacity}")
    # Ranges of consecutive sequence ids, keyed by remaining capacity. At most one sequence per piece is ever needed.
    ranges_by_space: dict[int, list[range]] = defaultdict(
        list, {capacity: [range(sum(histogram.values()))]}
    )
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        free_space, n_placed = length, 0
        while n_placed < count:
            free_space = next(
                space
                for space in range(free_space, capacity + 1)
                if ranges_by_space.get(space)
            )
            available = ranges_by_space[free_space].pop()
            per_sequence = min(free_space // length, count - n_placed)
            allocated = available[: (count - n_placed) // per_sequence]
            plan.append(
                SlotAllocation(
                    length,
                    n_placed,
                    len(allocated) * per_sequence,
                    allocated.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += len(allocated) * per_sequence
            ranges_by_space[free_space - per_sequence * length].append(allocated)
            if len(allocated) < len(available):
                ranges_by_space[free_space].append(available[len(allocated) :])
    return plan


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Each sequence is filled contiguously from offset 0, up to ``capacity``. Pieces of equal length are ranked by a
    seeded hash, so adjacent documents are not packed together and the result does not depend on partitioning.
    Duplicate rows each get their own slot. A length that is null or outside 1 to ``capacity`` raises ``ValueError``.
    All columns go through the sort, so drop unneeded ones first.
    """
    position_col, slots_col = (
        unique_column_name(pieces.columns, name) for name in ("position", "slots")
    )
    length = col("length")
    random_order = [xxhash64("doc_id", "piece", lit(seed)), col("doc_id"), col("piece")]
    numbered = add_global_row_number(pieces, [length, *random_order], position_col)
    histogram = dict(
        numbered.groupBy(when(length.between(1, capacity), length))
        .agg(F.count("*"))
        .collect()
    )
    plan = _build_plan_df(
        pieces.sparkSession, plan_slots(histogram, capacity), histogram
    )
    plan = plan.select(struct("*").alias(slots_col))

    slot = col(slots_col)
    rank = col(position_col) - slot["shorter_pieces"]
    index = rank - slot["first_rank"]
    joined = numbered.join(
        plan, (length == slot["length"]) & (index >= 0) & (index < slot["n_pieces"])
    )
    output_columns = {
        "sequence_id": slot["first_sequence"]
        + call_function("div", index, slot["per_sequence"]),
        "offset": slot["offset"] + index % slot["per_sequence"] * length,
    }
    return joined.withColumns(output_columns).drop(position_col, slots_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the ``pack_pieces`` output into one row per sequence, with ``n_tokens``, ``ids`` and ``pieces``.

    The piece offsets give a trainer its attention mask boundaries. A sequence has at most one piece per token.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        aggregate(
            col("pieces")["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _build_plan_df(
    spark: SparkSession, plan: list[SlotAllocation], histogram: Mapping[int, int]
) -> DataFrame:
    """Convert the plan to a DataFrame, adding ``shorter_pieces``, the number of pieces sorted before each length."""
    shorter_counts, running_total = {}, 0
    for length, count in sorted(histogram.items()):
        shorter_counts[length], running_total = running_total, running_total + count
    rows = [
        {**allocation._asdict(), "shorter_pieces": shorter_counts[allocation.length]}
        for allocation in plan
    ]
    schema = StructType.fromDDL(
        ", ".join(
            f"{name} bigint" for name in (*SlotAllocation._fields, "shorter_pieces")
        )
    )
    plan_df = create_local_dataframe(spark, rows, schema)
    return broadcast(plan_df) if len(plan) <= MAX_BROADCAST_SLOTS else plan_df


def _pieces(
    texts: list[bytes], encoder: TextEncoder, capacity: int, end_id: int
) -> dict[str, pa.Array]:
    pieces, counts = [], []
    for text in texts:
        ids = encoder.encode(text.decode(errors="replace")) + ids_to_bytes([end_id])
        ends = range(len(ids) // ID_BYTES, 0, -capacity)[::-1]
        for piece_index, end in enumerate(ends):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    piece_index,
                    start,
                    end - start,
                    ids[start * ID_BYTES : end * ID_BYTES],
                )
            )
        counts.append(len(ends))
    return {
        "pieces": to_list_array(
            pa.StructArray.from_arrays(
                list(map(pa.array, zip(*pieces))), list(_PIECE_FIELDS)
            ),
            counts,
        )
    }
