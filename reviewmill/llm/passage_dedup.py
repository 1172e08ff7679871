"""Deduplicate lines, paragraphs and long passages across the corpus by hashing.

Each unit is normalised and hashed to a digest, digests are grouped over the whole corpus, and all but the earliest
occurrence are removed. A passage pasted into the middle of a line changes that line's digest, so every fixed-width
sliding window of words is also a unit.

One row per window would mean one row per word. But adjacent windows usually share an anchor, or minimizer: the
half-width substring with the smallest digest (Roberts et al., 2004). Each such run of windows is shuffled as a single
row, and a run that duplicates an earlier one is removed in full. Windows are compared individually only where
different runs share an anchor, which happens at the boundaries of duplicated passages. The result is the same as
comparing all windows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from reviewmill.llm.spans import remove_spans
from reviewmill.llm.staging import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
    aggregate_for_skew_join,
    staging,
)
from reviewmill.llm.words import (
    TokenizedTexts,
    to_list_array,
    make_text_udf,
    concat_ranges,
)
from reviewmill.sources.storage import materialize_for_application

PASSAGE_WORDS = 50

# Minimum number of line feeds between two words for the second to start a new unit.
_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
_UNITS_SCHEMA = "units array<struct<digest: bigint, anchor: bigint, start: int, end: int, is_run: boolean>>"
_REMOVED_SCHEMA = (
    "array<struct<start: int, end: int, kept_doc_id: bigint, kept_start: int>>"
)


def dedup_passages(
    documents: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = PASSAGE_WORDS,
    rank: Column | None = None,
) -> DataFrame:
    """Remove from ``text`` every unit that also occurs earlier in the corpus, unless it overlaps its earliest copy.

    Units are each full text, the lines or paragraphs of at least ``min_words`` words, and every window of
    ``passage_words`` words (unless that is None). Comparison ignores whitespace and ASCII case. A duplicate of at
    least ``passage_words`` words is therefore removed in full, and a shorter one only if it is an entire line.
    Occurrences are ordered by ``rank`` (nulls last), then by id and position, never by input row order.

    Adds ``removed_chars`` and ``removed_spans``: the ``start`` and ``end`` of each removed unit, in code points of
    the original text, with the ``kept_doc_id`` and ``kept_start`` of an earlier occurrence. Units that overlap the
    same way in both locations are merged into one span. Other spans may overlap. ``has_passage`` distinguishes
    documents that had a window removed from those that only had short lines removed.

    Rows with null or empty text, or a null id, are passed through unchanged. Long texts are not truncated.
    Duplicate rows count as one document and get the same result; different texts with the same id are ordered by
    their hash.
    """
    if unit not in _LINE_BREAKS_BY_UNIT:
        raise ValueError(f"unit must be one of {', '.join(_LINE_BREAKS_BY_UNIT)}")
    if min_words < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("min_words and passage_words must be at least 1")
    units_udf = make_text_udf(
        partial(
            _extract_units,
            breaks=_LINE_BREAKS_BY_UNIT[unit],
            min_words=min_words,
            passage_words=passage_words,
        ),
        _UNITS_SCHEMA,
    )
    rank = lit(0) if rank is None else rank
    ranked = select_with_document_key(
        documents.filter(col("doc_id").isNotNull()), rank.alias("rank"), "text"
    )
    with staging(documents.sparkSession) as materialize:
        with staging(documents.sparkSession) as materialize_temp:
            candidates = materialize(
                _filter_shared_anchors(
                    materialize_temp(_explode_units(ranked, units_udf(col("text"))))
                )
            )
        compared = materialize(_compare_with_earliest(candidates))
        if passage_words:
            unresolved_runs = _filter_shared_anchors(
                materialize(compared.filter("is_run AND NOT is_later").distinct())
            )
            with staging(documents.sparkSession) as materialize_temp:
                windows = materialize_temp(
                    _expand_runs_to_windows(ranked, unresolved_runs, passage_words)
                )
                compared = compared.unionByName(
                    materialize(_compare_with_earliest(windows).filter("is_later"))
                )
        duplicate_spans = materialize_for_application(
            _merge_duplicate_spans(compared.filter("is_later"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        deduplicated_text = remove_spans(col("text"), result["spans"])
        return {
            "text": deduplicated_text,
            "removed_chars": when(result.isNull(), 0).otherwise(
                _covered_length(result["spans"])
            ),
            "removed_spans": coalesce(result["spans"], array().cast(_REMOVED_SCHEMA)),
            "has_passage": coalesce(result["has_passage"], lit(False)),
        }

    return join_on_document_key(documents, duplicate_spans, build_output_columns)


def _explode_units(ranked: DataFrame, extracted: Column) -> DataFrame:
    return ranked.withColumn("found", extracted).select(
        *DOCUMENT_KEY, "rank", inline("found.units")
    )


def _filter_shared_anchors(units: DataFrame) -> DataFrame:
    """Keep the units whose anchor occurs more than once. Only these can be full or partial duplicates."""
    shared_anchors = aggregate_for_skew_join(
        units, "anchor", count("*").alias("units")
    ).filter("units > 1")
    return units.join(shared_anchors, "anchor", "left_semi")


def _expand_runs_to_windows(
    ranked: DataFrame, runs: DataFrame, width: int
) -> DataFrame:
    """Expand the given runs into one row per window, each represented as a single-window run."""
    spans = runs.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("runs")
    )
    windows_udf = make_text_udf(partial(_extract_windows, width=width), _UNITS_SCHEMA)
    extracted = windows_udf(col("text"), col("runs.start"), col("runs.end"))
    return _explode_units(ranked.join(spans, list(DOCUMENT_KEY)), extracted)


def _compare_with_earliest(units: DataFrame) -> DataFrame:
    """Flag whether each unit ``is_later`` than the earliest with its digest, and add the ``shift`` between their starts."""
    sort_key = struct(
        col("rank").isNull().alias("unranked"), "rank", *DOCUMENT_KEY, "start", "end"
    )
    earliest = aggregate_for_skew_join(units, "digest", F.min(sort_key).alias("kept"))
    is_other_document = (col("doc_id") != col("kept.doc_id")) | (
        col("text_hash") != col("kept.text_hash")
    )
    return units.join(earliest, "digest").select(
        *(*DOCUMENT_KEY, "anchor", "start", "end", "is_run"),
        (is_other_document | (col("start") >= col("kept.end"))).alias("is_later"),
        col("kept.doc_id").alias("kept_doc_id"),
        (col("kept.start") - col("start")).alias("shift"),
    )


def _merge_duplicate_spans(duplicates: DataFrame) -> DataFrame:
    """Collect each document's sorted ``spans``, merging overlapping units with the same kept document and shift."""
    group_keys = [*DOCUMENT_KEY, "kept_doc_id", "shift"]
    window_spec = Window.partitionBy(*group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = duplicates.repartition(*DOCUMENT_KEY).withColumn(
        "opens", col("start") > prev_max_end
    )
    runs = runs.withColumn(
        "run",
        count_if("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    runs = runs.groupBy(*group_keys, "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        bool_or("is_run").alias("is_run"),
    )
    span = struct(
        "start", "end", "kept_doc_id", (col("start") + col("shift")).alias("kept_start")
    )
    return runs.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(span)).cast(_REMOVED_SCHEMA).alias("spans"),
        bool_or("is_run").alias("has_passage"),
    )


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one of the sorted spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["count"] + added_length).alias("count"), max_end.alias("reach")
        )

    return aggregate(
        spans, struct(lit(0).alias("count"), lit(0).alias("reach")), add_span
    )["count"]


def _extract_units(
    texts: list[bytes], breaks: int, min_words: int, passage_words: int | None
) -> dict[str, pa.Array]:
    words = TokenizedTexts.of(texts)
    begins, ends, digests = _find_whole_units(words, breaks, min_words)
    unit_arrays = [(begins, ends, digests, digests, np.zeros(len(begins), bool))]
    if passage_words:
        begins, ends, anchors = _find_anchor_runs(words, passage_words)
        unit_arrays.append(
            (
                begins,
                ends,
                words.run_hashes(begins, ends),
                anchors,
                np.ones(len(begins), bool),
            )
        )
    return _build_unit_lists(words, *map(np.concatenate, zip(*unit_arrays)))


def _extract_windows(
    texts: list[bytes], starts: pa.Array, ends: pa.Array, width: int
) -> dict[str, pa.Array]:
    words = TokenizedTexts.of(texts)
    word_indices = np.arange(len(words.hashes))
    position_keys = (words.text_of(word_indices) << 32) + words.character_span(
        word_indices, word_indices + 1
    )[0]
    text_indices = np.repeat(np.arange(len(texts)), starts.value_lengths().to_numpy())
    run_begins, run_ends = (
        np.searchsorted(
            position_keys, (text_indices << 32) + offsets.flatten().to_numpy()
        )
        for offsets in (starts, ends)
    )
    begins = concat_ranges(run_begins, run_ends - run_begins - width + 1)
    digests = words.run_hashes(begins, begins + width)
    return _build_unit_lists(
        words,
        begins,
        begins + width,
        digests,
        np.zeros_like(digests),
        np.ones(len(begins), bool),
    )


def _build_unit_lists(
    words: TokenizedTexts,
    begins: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
    anchors: np.ndarray,
    is_run: np.ndarray,
) -> dict[str, pa.Array]:
    fields = [
        digests.view(np.int64),
        anchors.view(np.int64),
        *words.character_span(begins, ends),
        is_run,
    ]
    units = pa.StructArray.from_arrays(
        fields, ["digest", "anchor", "start", "end", "is_run"]
    )
    counts = np.bincount(words.text_of(begins), minlength=len(words.counts))
    return {
        "units": to_list_array(units.take(np.argsort(begins, kind="stable")), counts)
    }


def _find_whole_units(
    words: TokenizedTexts, breaks: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word range and digest of each full text and each line or paragraph of at least ``min_words`` words."""
    word_after_newline = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    bounds = np.union1d(
        np.flatnonzero(np.bincount(word_after_newline) >= breaks), words.first
    )
    has_min_words = np.diff(bounds) >= min_words
    begins = bounds[:-1][has_min_words]
    ends = bounds[1:][has_min_words]
    text_indices = words.text_of(begins)
    needs_full_text_unit = words.counts > 0
    needs_full_text_unit[text_indices[ends - begins == words.counts[text_indices]]] = (
        False
    )
    begins = np.append(begins, words.first[:-1][needs_full_text_unit])
    ends = np.append(ends, words.first[1:][needs_full_text_unit])
    return begins, ends, words.run_hashes(begins, ends)


def _find_anchor_runs(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word range and anchor of each run of adjacent windows that share an anchor position.

    Ties for the smallest digest go to the leftmost position, so the anchor depends only on the window itself.
    """
    begins, ends, _ = words.windows(width)
    begins = begins[ends - begins == width]
    anchor_width = (width + 1) // 2
    positions = np.arange(len(words.hashes) - anchor_width + 1)
    digests = words.run_hashes(positions, positions + anchor_width)
    minimizers = _sliding_window_min(
        digests.view(np.int64) >> 32 << 32 | positions, width - anchor_width + 1
    )
    anchor_positions = minimizers[begins] & (2**32 - 1)
    is_run_start = np.diff(anchor_positions, prepend=-1) != 0
    return (
        begins[is_run_start],
        begins[np.roll(is_run_start, -1)] + width,
        digests[anchor_positions[is_run_start]],
    )


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, computed by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
