"""Utilities for merging half-open spans and removing them from text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import size, when

from reviewmill.llm.words import make_text_udf


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return them sorted by start."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] >= max_ends[:-1])
    return (
        starts[np.concatenate([[0], gaps + 1])],
        max_ends[np.concatenate([gaps, [-1]])],
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``. Spans are structs of ``start`` and ``end`` code point offsets, sorted by start.

    Spans may overlap. Null texts and texts without spans are returned unchanged.
    """
    has_spans = size(spans) > 0
    cleaned_text = make_text_udf(_remove_spans_batch, "text string")(
        when(has_spans, text), spans["start"], spans["end"]
    )["text"]
    return when(has_spans & text.isNotNull(), cleaned_text).otherwise(text)


def _remove_spans_batch(
    texts: list[bytes], starts: pa.Array, ends: pa.Array
) -> dict[str, list[str]]:
    return {
        "text": list(
            map(_remove_spans_from_text, texts, starts.to_pylist(), ends.to_pylist())
        )
    }


def _remove_spans_from_text(
    data: bytes, starts: list[int] | None, ends: list[int] | None
) -> str:
    text = data.decode(errors="replace")
    segments = []
    cursor = 0
    for start, end in zip(starts or (), ends or ()):
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
