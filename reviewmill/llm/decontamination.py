"""Detect benchmark contamination in a training corpus.

Each task splits its documents into shards, builds a word-level FM-index per shard, runs a backward search for the
benchmark phrases, locates the matches and merges them into spans. Phrases are streamed through each index one block at
a time, so regardless of benchmark size the corpus is read and indexed once and is never shuffled or persisted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reviewmill.llm.fm_index import FmIndex
from reviewmill.llm.spans import remove_spans, merge_spans
from reviewmill.llm.staging import unique_column_name, with_struct_fields
from reviewmill.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    to_list_array,
    make_text_udf,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Bytes of text per index. A larger document gets its own shard.
SHARD_BYTES = 2 * 2**20

# Bytes of benchmark text per broadcast. Executors keep the blocks on disk, and a task loads one at a time.
BLOCK_BYTES = 8 * 2**20

# Index symbols. The FM-index reserves 0 as its terminator.
_DOCUMENT_SEPARATOR = 1
_FIRST_WORD_ID = 2

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"


@dataclass(frozen=True)
class _PhraseBlock:
    """The word n-grams of a block of benchmark items, stored as slices of the block's word hashes."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    item: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _PhraseBlock:
        words = TokenizedTexts.of(
            [text or b"" for text in items["text"].to_pylist()],
            ALPHANUMERIC_TRANSLATION,
        )
        begins, ends, window_counts = words.windows(window_words)
        return cls(
            words.hashes,
            begins,
            ends,
            np.repeat(np.arange(len(window_counts)), window_counts),
            items["item_id"].combine_chunks(),
        )

    @classmethod
    def read(cls, block: Broadcast) -> _PhraseBlock:
        """Load a block from the broadcast's file if it has one, since ``value`` would stay cached in memory."""
        return cls(
            **(block.load_from_path(block._path) if block._path else block.value)
        )


class _ShardIndex:
    """A word-level FM-index over one shard of texts."""

    def __init__(self, words: TokenizedTexts):
        codes, unique_hashes = pd.factorize(words.hashes)
        self._first = words.first
        self._vocabulary = pd.Index(unique_hashes)
        self._index = FmIndex(
            np.insert(codes + _FIRST_WORD_ID, words.first[1:], _DOCUMENT_SEPARATOR)
        )

    def find(
        self, phrases: _PhraseBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return the begin and end word offsets of the merged matches, and the matching (text index, item id) pairs."""
        codes = self._vocabulary.get_indexer(phrases.hashes)
        oov_cumsum = np.concatenate([[0], np.cumsum(codes < 0)])
        in_vocabulary = oov_cumsum[phrases.ends] == oov_cumsum[phrases.begins]
        begins = phrases.begins[in_vocabulary]
        ends = phrases.ends[in_vocabulary]
        low, high = self._index.search(codes + _FIRST_WORD_ID, begins, ends)

        # Deduplicate phrases within and across items so that each is located only once.
        matches = pd.DataFrame(
            {
                "low": low,
                "high": high,
                "length": ends - begins,
                "item": phrases.item[in_vocabulary],
            }
        )
        matches = matches[low < high].drop_duplicates()
        matches["phrase"] = matches.groupby(["low", "length"], sort=False).ngroup()
        low, high, length = (
            matches.drop_duplicates("phrase")[["low", "high", "length"]].to_numpy().T
        )
        phrase_idx = np.repeat(np.arange(len(low)), high - low)
        positions = self._index.locate(low, high)

        text_idx = (
            np.searchsorted(
                self._first + np.arange(len(self._first)), positions, side="right"
            )
            - 1
        )
        pairs = (
            pd.DataFrame({"text": text_idx, "phrase": phrase_idx})
            .drop_duplicates()
            .merge(matches, on="phrase")
        )
        pair_text_idx, pair_item_idx = (
            pairs[["text", "item"]].drop_duplicates().to_numpy().T
        )
        return (
            *merge_spans(
                positions - text_idx, positions - text_idx + length[phrase_idx]
            ),
            pair_text_idx,
            phrases.item_ids.take(pair_item_idx),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words of each document that match a phrase in ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's phrases are its
    n-grams of ``window_words`` words, or the whole item if it is shorter. A word inside any phrase match counts as a
    hit.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted ids of the matched items), ``contaminated`` (at least one word
    and at least ``min_percent`` percent of words are hits) and ``spans``: the merged matches, as word offsets
    ``first_word`` to ``end_word`` and code point offsets ``start`` to ``end``, both end-exclusive.

    A null or empty document or item text has no words. Texts are never truncated. Each row's result depends only on
    its text, so ids may be null or duplicated. An item with a null id produces hits but is omitted from ``item_ids``.
    """
    item_ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    result_schema = (
        f"n_words bigint, n_hit bigint, item_ids {item_ids_type}, spans {_SPANS_SCHEMA}"
    )
    broadcast = documents.sparkSession.sparkContext.broadcast
    blocks = [
        broadcast(vars(_PhraseBlock.of(items.toArrow(), window_words)))
        for items in _blocks(benchmark, block_bytes)
    ]
    results = with_struct_fields(
        documents,
        make_text_udf(
            partial(_search_shard, blocks=blocks), result_schema, shard_bytes
        )(col("text")),
    )
    hit_count = col("n_hit")
    return results.withColumns(
        {
            "item_ids": sort_array(array_distinct("item_ids")),
            "contaminated": (hit_count > 0)
            & (hit_count * 100 >= col("n_words") * min_percent),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    row_col = unique_column_name(documents.columns, "row")
    flagged = find_contamination(
        documents.select(struct("*").alias(row_col), "text"), benchmark, **kwargs
    )
    return flagged.where(~col("contaminated")).select(f"{row_col}.*")


def remove_contaminated_spans() -> Column:
    """Return ``text`` without the spans from ``find_contamination``, to clean a document instead of dropping it."""
    return remove_spans(col("text"), col("spans"))


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks of about ``block_bytes``."""
    items = benchmark.select(
        "item_id", col("text").cast("binary").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(coalesce(F.length("text"), lit(0)) + 16)).first()[0] or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    return [
        items.where(pmod(xxhash64("item_id", "text"), num_blocks) == block_id)
        for block_id in range(num_blocks)
    ]


def _search_shard(texts: list[bytes], blocks: list[Broadcast]) -> dict:
    """Index one shard and search it for every block of phrases."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TRANSLATION)
    shard_index = _ShardIndex(words)
    *arrays, item_ids = zip(
        *(shard_index.find(_PhraseBlock.read(block)) for block in blocks)
    )
    (begins, ends, pair_text_idx), item_ids = map(
        np.concatenate, arrays
    ), pa.concat_arrays(item_ids)

    begins, ends = merge_spans(begins, ends)
    text_idx = words.text_of(begins)
    spans = [
        begins - words.first[text_idx],
        ends - words.first[text_idx],
        *words.character_span(begins, ends),
    ]
    non_null_idx = np.flatnonzero(item_ids.is_valid().to_numpy(zero_copy_only=False))
    non_null_idx = non_null_idx[np.argsort(pair_text_idx[non_null_idx], kind="stable")]
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(text_idx, ends - begins, len(texts)).astype(np.int64),
        "item_ids": to_list_array(
            item_ids.take(non_null_idx),
            np.bincount(pair_text_idx[non_null_idx], minlength=len(texts)),
        ),
        "spans": to_list_array(
            pa.StructArray.from_arrays(spans, _SPAN_FIELDS),
            np.bincount(text_idx, minlength=len(texts)),
        ),
    }
