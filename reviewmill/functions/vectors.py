"""Column expressions that read the stored entries of sparse MLlib vectors without converting them to dense."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    arrays_zip,
    lit,
    sqrt,
    unwrap_udt,
)


def vector_indices(vector: Column) -> Column:
    """Return the indices of the stored entries in ascending order."""
    return unwrap_udt(vector)["indices"]


def vector_values(vector: Column) -> Column:
    """Return the stored values in index order."""
    return unwrap_udt(vector)["values"]


def entries_of(vector: Column) -> Column:
    """Return the stored entries as an array of ``(slot, value)`` structs."""
    return arrays_zip(vector_indices(vector), vector_values(vector)).cast(
        "array<struct<slot:int,value:double>>"
    )


def value_sum(vector: Column) -> Column:
    """Sum the values in index order, so that equal vectors produce identical sums."""
    return aggregate(vector_values(vector), lit(0.0), lambda acc, x: acc + x)


def nonzero_count(vector: Column) -> Column:
    """Count the nonzero values."""
    return array_size(array_remove(vector_values(vector), 0.0))


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector_values(vector), lit(0.0), lambda acc, x: acc + x * x))
