"""Count tokens under greedy longest-match WordPiece tokenization, in a single pass over each word.

Restarting the match after every piece is quadratic in word length. Instead, the vocabulary trie has failure links,
as in LinMaxMatch (Song et al., 2021), and each link stores how many pieces it pops. Pieces are never materialized.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reviewmill.llm.encoding import resolve_vocabulary_path
from reviewmill.llm.staging import with_struct_fields
from reviewmill.llm.words import make_text_udf

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Bytes of text per batch, and the maximum number of distinct words whose token counts are cached per batch.
_CHUNK_BYTES = 32 * 2**20
_WORD_CACHE_SIZE = 2**18

_WORD_START = b" "
_CONTINUATION = b"##"
_ROOT, _NO_MATCH = 0, -1


@dataclass(frozen=True)
class WordPieceAutomaton:
    """A byte-level trie of the vocabulary, with failure links. Word-initial pieces are prefixed with a space.

    ``edges`` maps 256 * node + byte to the next node. When no edge matches, ``popped[node]`` pieces are complete and
    matching resumes at ``fallback[node]``.
    """

    edges: dict[int, int]
    fallback: list[int]
    popped: list[int]

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> WordPieceAutomaton:
        edges, children, terminal_nodes = {}, [[]], set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                if 256 * node + byte not in edges:
                    edges[256 * node + byte] = len(children)
                    children[node].append((byte, len(children)))
                    children.append([])
                node = edges[256 * node + byte]
            terminal_nodes.add(node)

        fallback = [_NO_MATCH] * len(children)
        popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if node in terminal_nodes:
                    fallback[node], popped[node] = _ROOT, 1
                    continue
                state, count = fallback[parent], popped[parent]
                while state != _NO_MATCH and 256 * state + byte not in edges:
                    state, count = fallback[state], count + popped[state]
                if state != _NO_MATCH:
                    fallback[node], popped[node] = edges[256 * state + byte], count
        return cls(edges, fallback, popped)

    @classmethod
    def from_file(cls, path: str | None = None) -> WordPieceAutomaton:
        """Load a ``.tiktoken`` rank file or a WordPiece vocabulary (one piece per line, ``##`` marking continuations).

        Defaults to ``DEFAULT_VOCABULARY`` in the directory given by the TOKENIZER_DIR environment variable.
        """
        vocab_path = resolve_vocabulary_path(path, DEFAULT_VOCABULARY)
        entries = [
            line.split()[0]
            for line in vocab_path.read_bytes().splitlines()
            if line.strip()
        ]
        if vocab_path.suffix == ".tiktoken":
            return cls.of(map(base64.b64decode, entries))
        return cls.of(
            (
                e.removeprefix(_CONTINUATION)
                if e.startswith(_CONTINUATION)
                else _WORD_START + e
            )
            for e in entries
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if any part of it matches no piece."""
        edges = self.edges
        fallback = self.fallback
        popped = self.popped
        node, count = _ROOT, 0
        for byte in _WORD_START + word:
            while (next_node := edges.get(256 * node + byte)) is None:
                node, count = fallback[node], count + popped[node]
                if node == _NO_MATCH:
                    return 0
            node = next_node
        while node != _ROOT:
            node, count = fallback[node], count + popped[node]
            if node == _NO_MATCH:
                return 0
        return count


def count_tokens(documents: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to each document.

    Words are split on ASCII whitespace and are case-sensitive. Each is tokenized left to right into the longest
    matching vocabulary pieces. A word that cannot be tokenized is unknown and counts as one token; this never happens
    with a byte-level vocabulary. Whitespace adds no tokens beyond each word's leading space.

    All three counts are 0 for a null or empty text. Texts and words are never truncated. Counts depend only on the
    text, so ids may be null or duplicated.
    """
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_struct_fields(
        documents,
        make_text_udf(
            partial(_count_tokens_batch, automaton=automaton), schema, _CHUNK_BYTES
        )(col("text")),
    )


def aggregate_token_counts(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of ``count_tokens`` into document, word, token and unknown-word totals per group."""
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_words", "n_tokens", "n_unknown")
    ]
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), *sums
    )


def _count_tokens_batch(
    texts: list[bytes], automaton: WordPieceAutomaton
) -> dict[str, list[int]]:
    count_word_tokens = lru_cache(_WORD_CACHE_SIZE)(automaton.count)
    result = {"n_words": [], "n_tokens": [], "n_unknown": []}
    for text in texts:
        counts = list(map(count_word_tokens, text.split()))
        n_unknown = counts.count(0)
        result["n_words"].append(len(counts))
        result["n_tokens"].append(sum(counts) + n_unknown)
        result["n_unknown"].append(n_unknown)
    return result
