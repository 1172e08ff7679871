"""Property-based tests for the NumPy helpers that run inside Python workers."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm.fm_index import FmIndex, build_suffix_array
from reviewmill.llm.spans import merge_spans
from reviewmill.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts
from tests.llm.corpus import tokenize_words

TEXTS = st.lists(
    st.text(st.sampled_from("aAbB \t\n\x0b\x00.é😀\xa0"), max_size=40), max_size=6
)
SEQUENCES = st.lists(st.integers(1, 3), max_size=200)
many_examples = settings(max_examples=200)


@many_examples
@given(TEXTS, st.booleans())
def test_word_hashes_are_equal_iff_words_are_equal(texts, alphanumeric):
    encoded = [text.encode() for text in texts]
    tokenized = (
        TokenizedTexts.of(encoded, ALPHANUMERIC_TRANSLATION)
        if alphanumeric
        else TokenizedTexts.of(encoded)
    )
    expected = [
        (
            tokenize_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
            if alphanumeric
            else tokenize_words(text)
        )
        for text in texts
    ]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert (
        len(set(zip(all_words, tokenized.hashes.tolist())))
        == len(set(all_words))
        == len(set(tokenized.hashes.tolist()))
    )

    word_indices = np.arange(len(all_words))
    spans = zip(
        tokenized.text_of(word_indices),
        *tokenized.character_span(word_indices, word_indices + 1),
    )
    assert [
        tokenize_words(texts[text_index][start:end])[0]
        for text_index, start, end in spans
    ] == all_words


@many_examples
@given(TEXTS)
def test_ngram_hashes_are_position_independent(texts):
    tokenized = TokenizedTexts.of([text.encode() for text in texts])
    starts, ends, _ = tokenized.windows(2)
    all_words = [word for text in texts for word in tokenize_words(text)]
    ngrams = [tuple(all_words[start:end]) for start, end in zip(starts, ends)]
    hashes = tokenized.run_hashes(starts, ends).tolist()
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@many_examples
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_cover_same_positions_without_overlap(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    covered = [
        position
        for span in zip(*merge_spans(starts, starts + lengths))
        for position in range(*span)
    ]
    assert covered == sorted(
        {
            position
            for start, length in spans
            for position in range(start, start + length)
        }
    )


@many_examples
@given(SEQUENCES, st.integers(1, 4))
def test_suffix_array_is_sorted_lexicographically(symbols, repeats):
    text = symbols * repeats + [0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@many_examples
@given(
    SEQUENCES,
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
    st.sampled_from([1, 4, 16]),
)
def test_fm_index_locates_every_occurrence(symbols, pattern, sample_rate):
    index = FmIndex(np.array(symbols, np.int64), sample_rate)
    positions = index.locate(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    assert sorted(positions) == [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
