"""Clean, measure and tokenize review text. Transformations return null for null input."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    trim,
    when,
)

# Markup and whitespace definitions. ``\s`` matches the six ASCII whitespace characters, not the no-break space.
TAG_PATTERN = r"<[^>]+>"
WHITESPACE_RUN_PATTERN = r"\s+"
WHITESPACE_CHARACTERS = " \t\n\x0b\f\r"


def is_empty(text: Column) -> Column:
    """Return true if the text is null or zero-length. A string of spaces is not empty."""
    return text.isNull() | (text == "")


def has_content(text: Column) -> Column:
    """Return false if the text is null, empty or only spaces. Tabs and line breaks count as content."""
    return text.isNotNull() & (trim(text) != "")


def strip_tags(text: Column) -> Column:
    """Replace each tag with a single space, preserving entities and the text between tags."""
    # No tag can end after the last ">". Excluding that tail from the match skips the regex for most
    # texts and avoids quadratic time on a long run of unclosed "<".
    tail = substring_index(text, ">", -1)
    head = left(text, length(text) - length(tail))
    return when(
        text.contains(">"), concat(regexp_replace(head, TAG_PATTERN, " "), tail)
    ).otherwise(text)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, WHITESPACE_RUN_PATTERN, " ")


def normalize_text(text: Column) -> Column:
    """Strip tags, collapse whitespace and trim the text."""
    # Most texts have no tags or irregular whitespace, and substring checks detect that much faster than a regex.
    needs_cleaning = (
        text.contains(">") | text.contains("  ") | _has_non_space_whitespace(text)
    )
    return trim(
        when(needs_cleaning, collapse_whitespace(strip_tags(text))).otherwise(text)
    )


def _has_non_space_whitespace(text: Column) -> Column:
    """Return true if the text contains whitespace other than spaces."""
    return reduce(or_, map(text.contains, WHITESPACE_CHARACTERS.replace(" ", "")))


def char_length(text: Column) -> Column:
    """Return the length in code points, not bytes."""
    return length(text)


def count_words(normalized: Column) -> Column:
    """Count the space-separated words in normalized text. An empty string counts as one word."""
    return array_size(split(normalized, " "))


def tokenize(text: Column) -> Column:
    """Lower-case the text and split it on each whitespace character.

    Punctuation stays attached to tokens. Leading and repeated whitespace produces empty tokens, trailing
    whitespace does not, and an empty string yields one empty token. The output matches MLlib's
    ``Tokenizer``, except that ``Tokenizer`` rejects nulls and lower-cases using the JVM locale.
    """
    # Fast path: most texts, including all normalized ones, can be split on plain spaces without the regex engine.
    trimmed = rtrim(text, lit(WHITESPACE_CHARACTERS))
    return (
        when(
            ~_has_non_space_whitespace(text) & ~text.endswith(" "),
            split(lower(text), " "),
        )
        .when(trimmed == "", empty_token_array())
        .otherwise(split(lower(trimmed), r"\s"))
    )


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove tokens that exactly match a stop word, preserving order and duplicates among the rest."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def empty_token_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return array().cast("array<string>")
