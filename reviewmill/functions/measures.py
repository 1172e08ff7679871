"""Column expressions for label indices, length buckets, ratios and UTC time buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    exp,
    floor,
    lit,
    timestamp_seconds,
    try_divide,
    try_subtract,
    unix_seconds,
    when,
)

from reviewmill.config import (
    LENGTH_BOUNDS,
    LENGTH_NAMES,
    LONG_REVIEW_LENGTH,
    NEGATIVE_LABEL,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def index_label(label: Column, base: int = NEGATIVE_LABEL) -> Column:
    """Convert a raw label to a zero-based class index. The range is not validated; int overflow returns null."""
    return try_subtract(label, lit(base)).try_cast("int")


def bucket_length(
    length: Column,
    bounds: Sequence[int] = LENGTH_BOUNDS,
    names: Sequence[str] = LENGTH_NAMES,
) -> Column:
    """Return the name of the first bucket whose upper bound exceeds the length, defaulting to the last bucket."""
    if len(names) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError(
            "length classes need ascending bounds and one more name than bounds"
        )
    return coalesce(
        *(when(length < bound, name) for bound, name in zip(bounds, names)),
        lit(names[-1]),
    )


def flag_long(length: Column, threshold: int = LONG_REVIEW_LENGTH) -> Column:
    """Return 1 if the length is at least the threshold, otherwise 0."""
    return (length >= threshold).cast("int")


def total(counts: Column) -> Column:
    """Sum the counts, returning 0 instead of null when there are no rows."""
    return coalesce(F.sum(counts), lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator)


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, computed in double precision and rounded half up to two decimals."""
    return (share(numerator, denominator) * 100).cast("decimal(5,2)")


def sigmoid(margin: Column) -> Column:
    """Convert a margin to the probability of the positive class."""
    return 1 / (1 + exp(-margin))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
