"""Encode texts to token ids in Python workers, using a ``tokenizers`` JSON file.

``tokenizers`` spends most of its time tracking byte offsets. When the file describes plain byte-level BPE, its
vocabulary is loaded into ``tiktoken`` instead, which produces the same ids about five times as fast. Any input on which
the two libraries could disagree falls back to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are packed as unsigned little-endian integers of this width.
ID_BYTES = 4

# Byte-level BPE pre-tokenization pattern. The group lets everything except the lookahead run without backtracking.
_SPLIT_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Tokens never cross the end of a word, so long texts are encoded in segments of about this many characters.
_STRETCH = 2**16
_WORD_END = re.compile(r"\S(?=[ \n])")

_ASCII = bytes(range(128))


def resolve_vocabulary_path(path: str | None, default: str) -> Path:
    """Return ``path`` if given, otherwise the ``default`` file under the TOKENIZER_DIR environment variable's path."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to the folder that holds {default}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.asarray(ids, f"<u{ID_BYTES}").tobytes()


class TextEncoder:
    """Encodes text to the same ids as the tokenizer, without truncation, padding or added special tokens.

    The tokenizer definition is serialized with the tasks, so executors do not need access to the file.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            _build_merge_ranks(config, Tokenizer.from_str(definition))
            if _is_plain_byte_level(config)
            else None
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> TextEncoder:
        """Load a tokenizer JSON file, by default ``DEFAULT_TOKENIZER`` as located by ``resolve_vocabulary_path``."""
        return cls(resolve_vocabulary_path(path, DEFAULT_TOKENIZER).read_text("utf-8"))

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text``, packed with ``ids_to_bytes``."""
        if self._ranks is None:
            return self._by_definition(text)
        return b"".join(
            (
                self._by_ranks(segment)
                if self._reads_alike(segment)
                else self._by_definition(segment)
            )
            for segment in _iter_text_segments(text)
        )

    def _reads_alike(self, segment: str) -> bool:
        """Return whether ``tiktoken`` can safely encode the segment.

        It must have no added tokens, no run long enough to overflow the regex stack, and no unassigned code points,
        which a newer Unicode version may define.
        """
        if len(segment) > 2 * _STRETCH or any(
            token in segment for token in self._added_tokens
        ):
            return False
        return "Cn" not in map(
            unicodedata.category, set(segment.encode().translate(None, _ASCII).decode())
        )

    def _by_definition(self, text: str) -> bytes:
        return ids_to_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_ranks(self, text: str) -> bytes:
        return ids_to_bytes(self._encoding.encode_to_numpy(text, disallowed_special=()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        # With no special tokens, tiktoken would search for the empty string at every character, so add a placeholder.
        placeholder_tokens = {"<|unused|>": max(self._ranks.values()) + 1}
        return tiktoken.Encoding(
            "bytes",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=placeholder_tokens,
        )


def _iter_text_segments(text: str) -> Iterator[str]:
    start = 0
    while boundary := _WORD_END.search(text, start + _STRETCH):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            _WORD_END.search(token["content"]),
        ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)


def _build_merge_ranks(config: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if merging by lowest id could differ from the merge list.

    The two are equivalent if ids follow the merge order and every token's bytes merge back into that token.
    """
    # The file represents printable bytes as themselves and all other bytes as characters starting at U+0100.
    char_to_byte = {
        chr(byte): byte for byte in range(0x21, 0x100) if chr(byte).isprintable()
    }
    char_to_byte |= {
        chr(0x100 + n): byte
        for n, byte in enumerate(sorted({*range(0x100)} - {*char_to_byte.values()}))
    }

    vocabulary = config["model"]["vocab"]
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
    ]
    ids = [vocabulary[token] for token in merged_tokens]
    is_reachable = (
        len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
    )
    if (
        ids != sorted(set(ids))
        or not char_to_byte.keys() <= vocabulary.keys()
        or not all(is_reachable)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged_tokens)
    }
