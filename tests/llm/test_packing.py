from __future__ import annotations

import os
import random
import struct
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from reviewmill.llm import encoding
from reviewmill.llm.encoding import DEFAULT_TOKENIZER, TextEncoder
from reviewmill.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import collect_multiset

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")

# Synthetic fragments that exercise every kind of token boundary when concatenated.
TEXT_FRAGMENTS = [
    *"as1'.|é中😀 \n\t\r\u00a0\u2003\x1f\x85\x00",
    "  ",
    "'ll",
    "'s",
    "The",
    "...",
    "<|endoftext|>",
    "<|",
]
TEXT_FRAGMENTS += ["<|unused|>", "\U000e0080"]


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_token_ids(ids: list[int]) -> bytes:
    return b"".join(struct.pack("<I", token_id) for token_id in ids)


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        piece_index = 0
        while start < len(ids):
            length = (len(ids) - start) % capacity or capacity
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    length,
                    encode_token_ids(ids[start : start + length]),
                )
            )
            start = start + length
            piece_index = piece_index + 1
    return pieces


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths from best-fit-decreasing packing, placing one piece at a time."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(packed_rows: list[Row]) -> list[int]:
    """Return the sorted sequence lengths, asserting that each is filled from offset 0 without gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_across_chunk_boundaries(monkeypatch, name):
    monkeypatch.setattr(encoding, "_STRETCH", 8)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder.from_file(tokenizer_path(name))
    for _ in range(20_000):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 20)))
        assert encoder.encode(text) == encode_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_token_ids_match_tokenizer_for_unicode_scripts_and_long_runs():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = TextEncoder.from_file()
    characters = map(
        chr, [*range(0x3100), *range(0x3100, 0xD800, 37), *range(0xE000, 0x20000, 5)]
    )
    for text in [
        *(f"a{c}'s 1{c}{c}.  {c} " for c in characters),
        " " * 1_100_000 + "a",
        "ab" * 200_000,
    ]:
        assert encoder.encode(text) == encode_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_typical_text_avoids_slow_path(monkeypatch):
    monkeypatch.delattr(TextEncoder, "_by_definition")
    assert TextEncoder.from_file().encode("It's 12 € for a café 😀\n" * 50_000)


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        TextEncoder.from_file()


def test_histogram_plan_matches_reference_best_fit():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))],
            k=rng.randint(0, 120),
        )
        plan = plan_slots(Counter(lengths), capacity)
        placements = [
            (slots, i, *divmod(i, slots.per_sequence))
            for slots in plan
            for i in range(slots.n_pieces)
        ]
        packed_rows = [
            Row(
                length=slots.length,
                sequence_id=slots.first_sequence + sequence_index,
                offset=slots.offset + slot_index * slots.length,
            )
            for slots, _, sequence_index, slot_index in placements
        ]
        assert get_sequence_lengths(packed_rows) == reference_best_fit(
            lengths, capacity
        )
        ranks = sorted(
            (slots.length, slots.first_rank + i) for slots, i, *_ in placements
        )
        assert ranks == sorted(
            (length, rank)
            for length, n in Counter(lengths).items()
            for rank in range(n)
        )


def test_plan_for_trillion_pieces_is_compact_with_high_utilization():
    rng = random.Random(3)
    histogram = {
        length: rng.randint(10**11, 2 * 10**11) // length for length in range(1, 2049)
    }
    plan = plan_slots(histogram)
    n_sequences = max(
        slots.first_sequence + slots.n_pieces // slots.per_sequence for slots in plan
    )
    assert len(plan) < 20_000
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.9999 * 2048 * n_sequences
    )


def test_packing_is_lossless_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (i, "same length" if i % 3 == 0 else generate_text(rng, rng.randint(0, 40)))
        for i in range(300)
    ]
    pieces_df = split_into_pieces(documents(spark, rows), TextEncoder.from_file(), 64)
    packed_df = pack_pieces(pieces_df, 64)
    assert collect_multiset(packed_df, *PIECE_COLUMNS) == Counter(
        reference_pieces(rows, 64)
    )
    assert get_sequence_lengths(packed_df.collect()) == reference_best_fit(
        [piece[3] for piece in reference_pieces(rows, 64)], 64
    )
    assert (
        collect_multiset(pack_pieces(pieces_df.repartition(5), 64))
        == collect_multiset(packed_df)
        != collect_multiset(pack_pieces(pieces_df, 64, seed=1))
    )

    unpacked = {}
    for sequence in assemble_sequences(packed_df).collect():
        assert len(sequence.ids) == 4 * sequence.n_tokens
        for offset, length, doc_id, piece in sequence.pieces:
            unpacked[doc_id, piece] = sequence.ids[4 * offset : 4 * (offset + length)]
    assert unpacked == {
        (doc_id, piece): ids for doc_id, piece, _, _, ids in reference_pieces(rows, 64)
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (None, " a" * 2047),
        (4, " a" * 2048),
        (5, "long text " * 200_000),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, rows), "length", "offset", "_position", "_slots", "_pieces"
    )
    packed_df = pack_pieces(split_into_pieces(corpus_df, TextEncoder.from_file()))
    assert collect_multiset(packed_df, *PIECE_COLUMNS) == Counter(
        reference_pieces(rows, 2048)
    )
    assert max(get_sequence_lengths(packed_df.collect())) == 2048
    assert_input_columns_preserved(packed_df, "_position", "_slots", "_pieces")
    assert (
        assemble_sequences(
            pack_pieces(
                split_into_pieces(documents(spark, []), TextEncoder.from_file())
            )
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 2048"):
        pack_pieces(
            documents(
                spark,
                [(1, 0, 5), (2, 0, length)],
                "doc_id bigint, piece int, length bigint",
            )
        )
