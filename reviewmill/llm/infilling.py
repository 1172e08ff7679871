"""Fill-in-the-middle (FIM) transform, which trains a left-to-right model to infill text (Bavarian et al., 2022).

Each text is split at two random token boundaries into a prefix, middle and suffix, and the middle is moved to the end.
A single match of ``(token)*`` finds all boundaries: the ``regex`` package records every capture of a repeated group,
so the capture end offsets give the token count and both split points without a loop over tokens. The UDF returns only
those three values; Spark generates the random numbers and assembles the output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from reviewmill.llm.staging import unique_column_name
from reviewmill.llm.words import make_text_udf

PLAIN, PSM, SPM = "plain", "psm", "spm"

FIM_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42

# A token is a word with its leading ASCII whitespace, or the trailing whitespace of a text.
_TOKENS = regex.compile(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)*")
_WORD_END = regex.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")

# A match object uses about 200 bytes per token. To bound memory, each match stops at the first word end after this
# many characters, and the next match resumes from there.
_CHARACTERS_PER_MATCH = 2**20


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that precede the three segments of a FIM-transformed text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        # Reject self-overlapping sentinels: after a segment ending in "#", "##" would match one character too early.
        for sentinel in astuple(self):
            if not sentinel or any(
                sentinel.endswith(sentinel[:length])
                for length in range(1, len(sentinel))
            ):
                raise ValueError(
                    f"{sentinel!r} is empty or ends as it begins, so texts could not be restored"
                )


def fill_in_middle(
    documents: DataFrame,
    rearranged_percent: int = FIM_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    seed: int = SEED,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply the FIM transform and add each document's training text as ``output``, without a shuffle.

    ``rearranged_percent`` percent of the documents are transformed. Of those, ``suffix_first_percent`` percent get
    ``form`` spm (suffix, prefix, middle) and the others psm. The rest are plain: ``output`` equals their text. Also
    adds ``n_tokens``, plus ``prefix_chars`` and ``middle_chars``, which count code points and are null for plain
    documents. Any of the three segments may be empty. All random choices depend only on the seed and the id, so
    duplicate rows get the same result.

    Null text is treated as empty. Empty texts, texts containing a sentinel and rows with a null id stay plain. Texts
    are never truncated.
    """
    draws, splits_col = (
        unique_column_name(documents.columns, name) for name in ("draws", "cuts")
    )
    text = coalesce(col("text"), lit(""))
    first_split_draw, second_split_draw, fim_draw, order_draw = (
        col(draws)[position] for position in range(4)
    )
    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    is_fim = (fim_draw % 100 < rearranged_percent) & (text != "") & ~has_sentinel
    form = when(
        is_fim, when(order_draw % 100 < suffix_first_percent, SPM).otherwise(PSM)
    ).otherwise(PLAIN)

    split_points_udf = make_text_udf(_cuts, "n_tokens bigint, start int, end int")
    df = documents.withColumn(draws, _draws(col("doc_id"), seed))
    df = df.withColumns(
        {
            splits_col: split_points_udf(text, first_split_draw, second_split_draw),
            "form": form,
        }
    )

    form = col("form")
    start = col(splits_col)["start"]
    end = col(splits_col)["end"]
    prefix = concat(lit(sentinels.prefix), left(text, start))
    middle = concat(lit(sentinels.middle), substr(text, start + 1, end - start))
    suffix = concat(lit(sentinels.suffix), substr(text, end + 1))
    output = when(form == PSM, concat(prefix, suffix, middle)).when(
        form == SPM, concat(suffix, prefix, middle)
    )
    new_columns = {
        "n_tokens": col(splits_col)["n_tokens"],
        "prefix_chars": when(form != PLAIN, start).cast("bigint"),
        "middle_chars": when(form != PLAIN, end - start).cast("bigint"),
        "output": output.otherwise(text),
    }
    return df.withColumns(new_columns).drop(draws, splits_col)


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Invert ``fill_in_middle``, recovering the exact original text from ``output`` and ``form``."""

    def split_segments(
        first_sentinel: str, second_sentinel: str
    ) -> tuple[Column, Column, Column]:
        first, rest = _split_at(
            substr(output, lit(len(first_sentinel) + 1)), second_sentinel
        )
        return first, *_split_at(rest, sentinels.middle)

    prefix, suffix, middle = split_segments(sentinels.prefix, sentinels.suffix)
    restored = when(form == PSM, concat(prefix, middle, suffix))
    suffix, prefix, middle = split_segments(sentinels.suffix, sentinels.prefix)
    return restored.when(form == SPM, concat(prefix, middle, suffix)).otherwise(output)


def _split_at(text: Column, delimiter: str) -> tuple[Column, Column]:
    before = substring_index(text, delimiter, 1)
    return before, substr(text, F.length(before) + len(delimiter) + 1)


def _draws(doc_id: Column, seed: int) -> Column:
    """Derive four deterministic 32-bit pseudorandom integers from the seed and document id."""
    digest = sha2(concat(lit(f"{seed}:"), doc_id.cast("string")), 256)
    return array(
        *(
            conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
            for i in range(4)
        )
    )


def _cuts(texts: list[bytes], *draws: pa.Array) -> dict[str, np.ndarray]:
    results = []
    for text, *row_draws in zip(
        texts, *(column.fill_null(0).to_pylist() for column in draws)
    ):
        boundaries = np.concatenate(
            [[0], *_iter_token_ends(text.decode(errors="replace"))]
        )
        results.append(
            (
                len(boundaries) - 1,
                *sorted(boundaries[draw % len(boundaries)] for draw in row_draws),
            )
        )
    return dict(zip(("n_tokens", "start", "end"), np.array(results).T))


def _iter_token_ends(text: str) -> Iterator[np.ndarray]:
    start = 0
    while start < len(text):
        boundary = _WORD_END.search(text, start + _CHARACTERS_PER_MATCH)
        end = boundary.end() if boundary else len(text)
        yield np.array(_TOKENS.fullmatch(text, start, end).ends(1))
        start = end
