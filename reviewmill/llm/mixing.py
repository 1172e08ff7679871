"""Mix sources to target weights by systematic sampling.

Each document has an expected number of copies. These are cumulatively summed within each source and shifted by one
random offset, and a document is emitted once for each integer boundary it crosses. Documents are ordered by size, so
a source misses its target by at most about one document, whereas independent sampling would have high variance.

No task processes a whole source: each source is partitioned into cells by size class and hash, and a document's
position is the row count of earlier cells plus its row number within its own cell. No task processes all sources
either, so the source column can have very high cardinality (for example, one source per web domain).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnan,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reviewmill.llm.ranking import add_global_row_number
from reviewmill.llm.staging import Materializer, staging, unique_column_name
from reviewmill.sources.storage import materialize_for_application

BUDGET_RATIO = 1.5
MAX_REPEATS = 2.0

# Number of hash buckets (cells) per source and size class, regardless of the document count.
STRIPES = 1024

_SIZE_CLASSES_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(
        F.size(array_remove(split(coalesce(text, lit("")), r"\s"), "")), lit(0)
    ).cast("bigint")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = add_global_row_number(
        documents.select("source").distinct(),
        [col("source").asc_nulls_last()],
        "position",
    )
    weight = array(*(lit(float(weight)) for weight in cycle))[
        col("position") % len(cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, budget_ratio: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` word count to each source, based on its ``source_size`` and ``weight``.

    The budget, ``budget_ratio`` times the total word count, is allocated by weight. Each source is capped at
    ``max_repeats`` times its size, and the excess is redistributed to the others, again by weight. Each iteration
    runs one aggregation over ``sources``, which should therefore be cheap to rescan. Few iterations are needed,
    regardless of the number of sources.
    """
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, size * float(max_repeats)).otherwise(0.0)
    words_per_weight, prev_capped_words = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        sums = sources.agg(
            F.sum(size), F.sum(when(is_capped, size)), F.sum(when(~is_capped, weight))
        ).first()
        total_words, capped_words, uncapped_weight = (total or 0 for total in sums)
        if capped_words <= prev_capped_words or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = (
            budget_ratio * total_words - max_repeats * capped_words
        ) / uncapped_weight
        prev_capped_words = capped_words


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = BUDGET_RATIO,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    stripes: int = STRIPES,
) -> DataFrame:
    """Compute how many copies of each document to sample. ``weights`` has a ``weight`` for each ``source``.

    Adds ``size`` (word count), the source's ``source_size`` and ``target`` (see ``compute_source_targets``),
    ``copies``, and ``taken`` (copies times size). ``copies`` is target / source_size, rounded up or down. The result
    depends only on the rows and the seed, not on partitioning.

    Null is treated as a regular source. A source with no positive weight, or with no words, gets no copies. Null or
    empty text has size 0, and long texts are not truncated. Null ids are allowed, and each duplicate row counts as a
    separate document.
    """
    cell_col, order_col, cell_info_col = (
        unique_column_name(documents.columns, name)
        for name in ("cell", "order", "place")
    )
    size = col("size")
    seeded_hash = xxhash64("doc_id", "text", lit(seed))
    size_class = floor(log2(size + 1) * _SIZE_CLASSES_PER_DOUBLING)
    bucketed = documents.withColumn("size", word_count(col("text"))).withColumns(
        {
            cell_col: struct(
                "source",
                size_class.alias("size_class"),
                pmod(seeded_hash, stripes).alias("stripe"),
            ),
            order_col: struct(size, seeded_hash.alias("luck"), "doc_id"),
        }
    )
    with staging(documents.sparkSession) as materialize:
        cells = materialize(
            bucketed.groupBy(col(cell_col).alias("cell")).agg(
                count("*").alias("rows"), F.sum(size).alias("words")
            )
        )
        cell_offsets = materialize_for_application(
            _compute_cell_offsets(
                cells, weights, budget_ratio, max_repeats, materialize
            )
        ).toDF(cell_col, cell_info_col)

    source_size = col(cell_info_col)["source_size"]
    target = col(cell_info_col)["target"]
    rate = least(
        coalesce(try_divide(target, source_size), lit(0.0)), lit(float(max_repeats))
    )
    position = col(cell_info_col)["rows_before"] + row_number().over(
        Window.partitionBy(cell_col).orderBy(order_col)
    )
    offset = (
        shiftrightunsigned(xxhash64(col(cell_col)["source"], lit(seed)), 32) / 2**32
    )
    planned = bucketed.join(cell_offsets, cell_col).withColumns(
        {"source_size": source_size, "target": target, "copies": position}
    )
    planned = planned.withColumn(
        "copies", _count_boundary_crossings(col("copies"), rate, offset)
    )
    return planned.withColumn("taken", col("copies") * size).drop(
        cell_col, order_col, cell_info_col
    )


def explode_copies(planned: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times, numbered from 1 in ``copy``."""
    copy_col = unique_column_name(planned.columns, "copy")
    exploded = planned.withColumn(
        copy_col, explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )
    return exploded.withColumn("copy", col(copy_col).cast("int")).drop(copy_col)


def _count_boundary_crossings(position: Column, rate: Column, offset: Column) -> Column:
    """Count the integers the offset prefix sum crosses at ``position``. Whole copies are added outside the sum."""
    whole_copies = floor(rate)
    before, after = (
        floor(offset + (rate - whole_copies) * n_rows)
        for n_rows in (position - 1, position)
    )
    return whole_copies + least(after - before, lit(1))


def _compute_cell_offsets(
    cells: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_repeats: float,
    materialize: Materializer,
) -> DataFrame:
    """Return each cell's row offset within its source, along with that source's size and target."""

    def sum_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("rows").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("rows")

    # Wrapping the join key in a struct makes plain equi-joins null-safe.
    source_key = struct("source").alias("source")
    cells = cells.select("cell.*", "cell", "rows", "words").withColumn(
        "source", source_key
    )
    size_classes = cells.groupBy("source", "size_class").agg(
        F.sum("rows").alias("rows"), F.sum("words").alias("words")
    )
    valid_weight = when(
        (col("weight") > 0) & ~isnan("weight"), col("weight").cast("double")
    )
    sources = (
        size_classes.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .join(
            weights.select(source_key, valid_weight.alias("weight"))
            .groupBy("source")
            .max("weight"),
            "source",
            "left",
        )
        .select(
            "source", "source_size", coalesce("max(weight)", lit(0.0)).alias("weight")
        )
    )
    size_classes = size_classes.select(
        "source",
        "size_class",
        sum_preceding_rows(["source"], "size_class").alias("earlier_classes"),
    )
    size_classes = size_classes.join(
        compute_source_targets(materialize(sources), budget_ratio, max_repeats),
        "source",
    )
    row_offset = col("earlier_classes") + sum_preceding_rows(
        ["source", "size_class"], "stripe"
    )
    return (
        cells.join(size_classes, ["source", "size_class"])
        .withColumn("rows_before", row_offset)
        .select("cell", struct("rows_before", "source_size", "target").alias("place"))
    )
