"""An FM-index (Ferragina and Manzini, 2000) over an integer sequence, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from reviewmill.llm.words import concat_ranges

# Suffix array sampling interval, in sequence positions. Locating a match takes fewer steps than this.
SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._blocks = packed.view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        lower_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & lower_bits_mask
        )

    def follow(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions through a stable partition with zeros before ones, on the side selected by ``is_set``."""
        rank = self.rank(positions)
        return np.where(is_set, self.zeros + rank, positions - rank)


class WaveletTree:
    """A wavelet tree with each level's nodes concatenated into one bit vector, least significant bit first.

    Each level stably sorts the symbols by one more bit. Traversing the levels from a position for symbol c therefore
    yields the number of smaller symbols plus the rank of c at that position: the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(max(1, int(symbols.max()).bit_length())):
            is_set = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bits in enumerate(self._levels):
            positions = bits.follow(positions, (symbols >> level) & 1 == 1)
        return positions

    def sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``sorted_rank`` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.follow(positions, bits.at(positions))
        return positions


class FmIndex:
    """Finds patterns in a sequence of positive integers without storing the sequence or its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._length = len(text)
        self._largest = int(text.max())
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, patterns: np.ndarray, begins: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each slice of ``patterns``. The range is empty if none matches."""
        low = np.zeros(len(begins), np.int64)
        high = np.full(len(begins), self._length)
        active, step = np.flatnonzero(ends > begins), 1
        while len(active):
            symbols = patterns[ends[active] - step]
            in_alphabet = (symbols > 0) & (symbols <= self._largest)
            low[active] = self._preceding.sorted_rank(symbols, low[active])
            high[active] = np.where(
                in_alphabet,
                self._preceding.sorted_rank(symbols, high[active]),
                low[active],
            )
            active = active[
                (low[active] < high[active]) & (ends[active] - step > begins[active])
            ]
            step += 1
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the sequence position of every suffix in the given ranges, concatenated in range order."""
        rows = concat_ranges(low, high - low)
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.sorted_position(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique 0.

    Uses prefix doubling: sorts by the first few symbols, then doubles the prefix length for suffixes still tied.
    """
    length = len(text)
    bits_per_symbol = max(1, int(text.max()).bit_length())
    prefix_length = 63 // bits_per_symbol
    padded = np.append(text, np.zeros(prefix_length, text.dtype))
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + length]

    suffix_array = np.arange(length)
    rank = np.empty(length, np.int64)
    tied_idx = np.arange(length)
    while True:
        order = np.argsort(keys)
        keys = keys[order]
        tied_suffixes = suffix_array[tied_idx][order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_idx] = tied_suffixes
        rank[tied_suffixes] = np.maximum.accumulate(tied_idx * is_group_start[:-1])
        tied_idx = tied_idx.compress(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(tied_idx):
            return suffix_array
        tied_suffixes = suffix_array[tied_idx]
        keys = rank[tied_suffixes] * length + rank[tied_suffixes + prefix_length]
        prefix_length *= 2
