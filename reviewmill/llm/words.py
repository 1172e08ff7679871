"""Vectorized tokenization and word hashing for batches of texts in Python workers."""

from __future__ import annotations

import ctypes
import string
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bytes of text per chunk. At this size the working arrays fit in CPU cache; they use about 30 times the input's memory.
CHUNK_BYTES = 2**20

_SPACE = ord(" ")
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Two tokenization modes: split on ASCII whitespace, or split on any ASCII character that is not a letter or digit.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a list of UTF-8 texts, in order. Text ``i`` has the word indices ``first[i]:first[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``data``, which holds the concatenated texts, each padded with spaces.
    """

    data: np.ndarray
    text_starts: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], translation: bytes = WHITESPACE_TRANSLATION
    ) -> TokenizedTexts:
        joined = b" ".join([b"", *texts, b" " * 8])
        normalized = joined.translate(translation)
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        first = np.searchsorted(starts, text_starts)
        return cls(
            np.frombuffer(joined, np.uint8),
            text_starts,
            first,
            starts,
            ends,
            _hash_words(normalized, starts, ends),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of every n-gram of ``length`` words, and the n-gram count per text.

        N-grams do not cross text boundaries. A non-empty text with fewer words yields one shorter n-gram.
        """
        widths = np.minimum(self.counts, length)
        ngram_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        ngram_starts = concat_ranges(self.first[:-1], ngram_counts)
        return (
            ngram_starts,
            ngram_starts + np.repeat(widths, ngram_counts),
            ngram_counts,
        )

    def run_hashes(
        self, ngram_starts: np.ndarray, ngram_ends: np.ndarray
    ) -> np.ndarray:
        """Return a rolling hash of each given n-gram that depends only on its words and their order."""
        powers, inverse_powers = (
            _powers(base, len(self.hashes) + 1)
            for base in (_GOLDEN_RATIO_64, pow(_GOLDEN_RATIO_64, -1, 2**64))
        )
        prefix_sums = np.zeros(len(powers), np.uint64)
        np.cumsum(self.hashes * powers[:-1], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[ngram_ends] - prefix_sums[ngram_starts])
            * inverse_powers[ngram_starts]
        )

    def character_span(
        self, ngram_starts: np.ndarray, ngram_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and end offsets of each given n-gram within its text, in code points."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.text_starts[self.text_of(ngram_starts)],
                self.starts[ngram_starts],
                self.ends[ngram_ends - 1],
            )
        )
        return start - text_start, end - text_start

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most eight) of each word. These hashes differ from whole-word hashes."""
        prefixes = _sliding_uint64_view(self.data.tobytes().lower())[self.starts]
        return mix64(
            prefixes & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, length)]
        )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def make_text_udf(
    func: Callable[..., Mapping[str, Sequence]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap a function over a list of UTF-8 texts as an Arrow UDF that returns a struct matching ``schema_ddl``.

    ``func`` receives whole texts in chunks of about ``chunk_bytes``, with nulls replaced by empty texts, followed by
    the matching Arrow slices of any extra columns. It must return a mapping from field name to values.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in _chunk_slices(columns[0], chunk_bytes):
            values = func(
                [text or b"" for text in columns[0][chunk].to_pylist()],
                *(c[chunk] for c in columns[1:]),
            )
            arrays = [_as_arrow(values[field.name], field.type) for field in arrow_type]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        release_memory()
        return pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    udf = arrow_udf(process_batch, schema).asNondeterministic()
    return lambda text, *extra_cols: udf(text.cast("binary"), *extra_cols)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield the binary first column of a task's batches as lists of texts, chunked as in ``make_text_udf``."""
    for batch in batches:
        for chunk in _chunk_slices(batch[0], CHUNK_BYTES):
            yield [text or b"" for text in batch[0][chunk].to_pylist()]
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _as_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte blocks, with one vectorized pass for the first blocks and another for the rest."""
    blocks = _sliding_uint64_view(data)
    lengths = ends - starts
    sums = (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * np.uint64(_GOLDEN_RATIO_64)
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        tail_blocks = (
            blocks[starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        tail_hashes = mix64(
            tail_blocks + offsets.view(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
        )
        sums[long_words] += np.add.reduceat(
            tail_hashes, np.cumsum(n_tail_blocks) - n_tail_blocks
        )
    return mix64(sums)
