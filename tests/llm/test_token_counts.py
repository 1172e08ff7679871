from __future__ import annotations

import base64
import os
import random
from collections import Counter
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reviewmill.llm.token_counts import (
    DEFAULT_VOCABULARY,
    WordPieceAutomaton,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import collect_multiset


def greedy_token_count(word: bytes, vocabulary: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        length = next(
            (
                length
                for length in range(len(remaining), 0, -1)
                if remaining[:length] in vocabulary
            ),
            0,
        )
        if not length:
            return 0
        remaining, count = remaining[length:], count + 1
    return count


@settings(max_examples=500)
@given(
    st.sets(st.from_regex(rb" ?[ab]{1,5}| ", fullmatch=True), max_size=20),
    st.from_regex(rb"[ab]{1,20}", fullmatch=True),
)
def test_automaton_count_matches_greedy_search(vocabulary, word):
    assert WordPieceAutomaton.of(vocabulary).count(word) == greedy_token_count(
        word, vocabulary
    )


def test_wordpiece_counts_match_tokenizers_library(spark, tmp_path):
    rng = random.Random(9)
    subwords = ["".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(120)]
    vocabulary = [
        "[UNK]",
        *sorted({rng.choice(["", "##"]) + subword for subword in subwords}),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), "utf-8")
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: i for i, token in enumerate(vocabulary)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    rows = [(i, "".join(rng.choices("aabbcé  \nx", k=200))) for i in range(30)]
    result = count_tokens(
        documents(spark, rows),
        WordPieceAutomaton.from_file(str(tmp_path / "vocab.txt")),
    )
    tokens_by_id = {doc_id: tokenizer.encode(text).tokens for doc_id, text in rows}
    assert collect_by_id(result, "n_tokens", "n_unknown") == {
        i: (len(tokens), tokens.count("[UNK]")) for i, tokens in tokens_by_id.items()
    }


def test_default_vocabulary_produces_no_unknown_tokens(spark):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    vocabulary = {base64.b64decode(line.split()[0]) for line in lines}
    rows = [
        (1, "Unbelievably, the 😀 straße costs 12.50€\x00"),
        (2, generate_text(random.Random(10), 300)),
    ]
    expected = {
        i: (
            sum(greedy_token_count(word, vocabulary) for word in text.encode().split()),
            0,
        )
        for i, text in rows
    }
    assert (
        collect_by_id(
            count_tokens(documents(spark, rows), WordPieceAutomaton.from_file()),
            "n_tokens",
            "n_unknown",
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    automaton = WordPieceAutomaton.of([b" a", b"a", b"a" * 50 + b"b"])
    rows = [(1, None), (2, ""), *[(3, "aa\tx ")] * 2, (None, "a" * 500_000)]
    result = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), automaton
    )
    assert collect_multiset(
        result, "doc_id", "n_words", "n_tokens", "n_unknown"
    ) == Counter(
        [(1, 0, 0, 0), (2, 0, 0, 0), *[(3, 2, 3, 1)] * 2, (None, 1, 500_000, 0)]
    )
    assert_input_columns_preserved(result, "_fields")
    assert collect_multiset(aggregate_token_counts(result)) == Counter(
        [(5, 5, 500_006, 2)]
    )
    assert collect_multiset(
        aggregate_token_counts(count_tokens(documents(spark, []), automaton))
    ) == Counter([(0, 0, 0, 0)])
