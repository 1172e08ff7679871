"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes new min-hashes for every hash table. Here each document gets a few short half keys, and
every pair of them forms the key of one table (Andoni and Indyk, 2006; Christiani, 2019): 276 tables of six min-hashes
cost 72 min-hashes instead of 1,656. Half keys unique to one document are dropped before pairs are generated.

Every edge is verified against the full shingle sets, without an all-pairs comparison within each bucket:

1. Documents with identical sets are linked immediately and collapsed into one representative.
2. Each bucket member is compared with the bucket's leader, its most representative member. This connects a cluster
   of any size in linear time.
3. Documents that still collide with another component are pruned if they share too few shingles with all other
   components to reach the threshold. This rules out documents that only have a passage in common.
4. The remaining documents, mostly cluster outliers, are compared with all their candidates. This runs inside tasks,
   on tiles of bounded size, and emits only edges that merge two components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reviewmill.llm.components import connected_components
from reviewmill.llm.staging import (
    DOCUMENT_KEY,
    Materializer,
    join_on_document_key,
    select_with_document_key,
    aggregate_for_skew_join,
    staging,
    unique_column_name,
)
from reviewmill.llm.words import TokenizedTexts, to_list_array, make_text_udf, mix64
from reviewmill.sources.storage import materialize_for_application

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Approximate limits on the shingles and documents per side of a tile. The document limit bounds tiles of short texts.
TILE_SHINGLES = 2**18
TILE_DOCUMENTS = 2**9

_SET_KEY_COLUMNS = ["fingerprint", "n_shingles"]

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class LshBanding:
    """LSH with ``halves`` half keys of ``rows`` min-hashes each. Documents collide if any two half keys match."""

    halves: int = 24
    rows: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets of this Jaccard similarity share no bucket (default 0.00004 at 0.75)."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)

    def half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per set. The sets are concatenated in ``shingles`` and must be non-empty."""
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(self.halves, self.rows, 2), dtype=np.uint32
        )
        shingles32 = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        keys = np.empty((self.halves, len(starts)), np.uint64)
        for half in range(self.halves):
            key = mix64(np.full(len(starts), half + 1, np.uint64))
            for multiplier, increment in coefficients[half]:
                np.add(
                    np.multiply(shingles32, multiplier | 1, out=permuted),
                    increment,
                    out=permuted,
                )
                key = mix64(key + np.minimum.reduceat(permuted, starts))
            keys[half] = key
        return keys.T


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    banding: LshBanding = LshBanding(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents into connected components by text similarity.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or one shingle of all its words if it is shorter. Two documents are linked if their
    Jaccard similarity is at least ``min_percent`` percent; see ``LshBanding.miss_probability`` for the small false
    negative rate.

    Adds ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (whether the row has that id).

    Null or empty text has no shingles and matches nothing. Long texts are not truncated. Rows that share an id belong
    to one component, whether or not they are identical. Rows with a null id are kept, with a null ``component_id``.
    """
    sketch_udf = make_text_udf(
        partial(_compute_minhash_sketch, shingle_words=shingle_words, banding=banding),
        "n_shingles bigint, fingerprint bigint, halves array<bigint>",
    )
    with staging(documents.sparkSession) as materialize:
        sketches = materialize(
            select_with_document_key(
                documents, sketch_udf(col("text")).alias("sketch")
            ).select(*DOCUMENT_KEY, "sketch.*")
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = materialize(
            valid_sketches.groupBy(*_SET_KEY_COLUMNS).agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("halves").alias("halves"),
            )
        )
        representatives = distinct_sets.filter("copies > 1").select(
            *_SET_KEY_COLUMNS, col("doc_id").alias("first")
        )
        exact_edges = valid_sketches.join(representatives, _SET_KEY_COLUMNS).select(
            "doc_id", "first"
        )
        members = materialize(_filter_shared_half_keys(distinct_sets))
        shingle_sets = materialize(
            _compute_member_shingles(documents, members, shingle_words)
        )
        edges = _verify_pairs(
            _pair_with_bucket_leaders(members, min_percent), shingle_sets, min_percent
        ).union(exact_edges)
        components = connected_components(materialize(edges), materialize)

        unresolved = _find_unresolved_members(
            _with_component(members, components), shingle_sets, min_percent, materialize
        )
        cross_edges = materialize(
            _find_cross_component_edges(
                materialize(_assign_cohorts(unresolved)),
                shingle_sets,
                min_percent,
                tile_shingles,
            )
        )
        if not cross_edges.isEmpty():
            components = connected_components(
                components.union(cross_edges), materialize
            )
        results = sketches.select(*DOCUMENT_KEY, "n_shingles").dropDuplicates(
            list(DOCUMENT_KEY)
        )
        results = materialize_for_application(_with_component(results, components))
    return join_on_document_key(
        documents,
        results,
        lambda result: {
            "n_shingles": result["n_shingles"],
            "component_id": result["component"],
            "kept": col("doc_id").eqNullSafe(result["component"]),
        },
    )


def drop_near_duplicates(documents: DataFrame, **kwargs: int | LshBanding) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving the input columns.

    Rows that share a kept id are deduplicated to one. All rows with a null id are kept.
    """
    kept_ids = (
        find_near_duplicates(documents.select("doc_id", "text"), **kwargs)
        .filter("kept")
        .select("doc_id")
    )
    row_number_col = unique_column_name(documents.columns, "number")
    numbered = documents.join(kept_ids, "doc_id", "left_semi").withColumn(
        row_number_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(F.hash("text"))),
    )
    deduplicated = numbered.filter(col(row_number_col) == 1).drop(row_number_col)
    return documents.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _compute_member_shingles(
    documents: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    shingles_udf = make_text_udf(
        partial(_compute_shingle_lists, shingle_words=shingle_words),
        "shingles array<bigint>",
    )
    texts = documents.select("doc_id", "text").join(
        _hint_shuffle_hash(members), "doc_id", "left_semi"
    )
    return texts.select(
        "doc_id", shingles_udf(col("text"))["shingles"].alias("shingles")
    )


def _hint_shuffle_hash(ids: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid broadcasting narrow rows that grow with the corpus or sorting texts or sets."""
    return ids.hint("shuffle_hash")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _filter_shared_half_keys(distinct_sets: DataFrame) -> DataFrame:
    """Keep the sets that share at least two half keys with other sets, and drop their unshared keys."""
    half_keys = distinct_sets.select(
        "doc_id", "n_shingles", "copies", explode("halves").alias("half")
    )
    shared_keys = aggregate_for_skew_join(
        half_keys, "half", count("*").alias("sets")
    ).filter("sets > 1")
    members = half_keys.join(shared_keys, "half", "left_semi").groupBy(
        "doc_id", "n_shingles", "copies"
    )
    return members.agg(sort_array(collect_set("half")).alias("halves")).filter(
        F.size("halves") >= 2
    )


def _explode_buckets(members: DataFrame, *columns: str) -> DataFrame:
    """Return one row per pair of a member's half keys, with the pair hashed into a ``bucket`` id."""
    first_halves = members.select(
        *columns, "halves", posexplode("halves").alias("position", "half")
    )
    pairs = first_halves.select(
        *columns,
        "half",
        explode(F.slice("halves", col("position") + 2, F.size("halves"))),
    )
    return pairs.select(*columns, xxhash64("half", "col").alias("bucket"))


def _meets_similarity_threshold(
    overlap: ColumnOrArray,
    size: ColumnOrArray,
    other_size: ColumnOrArray,
    min_percent: int,
) -> ColumnOrArray:
    """Check whether two sets with this intersection size reach the Jaccard similarity threshold."""
    return overlap * (100 + min_percent) >= (size + other_size) * min_percent


def _pair_with_bucket_leaders(members: DataFrame, min_percent: int) -> DataFrame:
    """Pair each member with the leader of each of its buckets, chosen by most shared half keys, then most copies."""
    ranked = members.withColumn(
        "rank", -shiftleft(F.size("halves").cast("bigint"), 40) - col("copies")
    )
    buckets = _explode_buckets(ranked, "doc_id", "n_shingles", "rank")
    leaders = aggregate_for_skew_join(
        buckets, "bucket", F.min(struct("rank", "doc_id", "n_shingles")).alias("leader")
    )
    sizes = col("n_shingles"), col("leader.n_shingles")
    pairs = buckets.join(leaders, "bucket").filter(
        col("doc_id") != col("leader.doc_id")
    )
    pairs = pairs.filter(
        _meets_similarity_threshold(least(*sizes), *sizes, min_percent)
    )
    return pairs.select("doc_id", col("leader.doc_id").alias("other_id")).distinct()


def _find_unresolved_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    materialize: Materializer,
) -> DataFrame:
    """Find members that may collide with another component and share enough shingles with other components to match."""
    half_keys = members.select(
        "doc_id", "n_shingles", "component", explode("halves").alias("half")
    )
    shared_keys_by_doc = _filter_multi_component_keys(half_keys, "half").groupBy(
        "doc_id", "n_shingles", "component"
    )
    candidates = materialize(
        shared_keys_by_doc.agg(collect_set("half").alias("halves")).filter(
            F.size("halves") >= 2
        )
    )

    shingles = shingle_sets.join(
        _hint_shuffle_hash(candidates.select("doc_id", "component")), "doc_id"
    )
    shingles = shingles.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    shared_counts = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("doc_id")
        .agg(count("*").alias("foreign"))
    )
    return materialize(
        candidates.join(shared_counts, "doc_id").filter(
            col("foreign") * 100 >= col("n_shingles") * min_percent
        )
    )


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one component."""
    return df.join(
        aggregate_for_skew_join(df, key, _has_multiple_components()).filter("several"),
        key,
        "left_semi",
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("several")


def _assign_cohorts(unresolved: DataFrame) -> DataFrame:
    """Return one row per member and ``cohort``, the most frequent component for one of the member's half keys.

    Members that share a bucket also share a cohort, and a cluster has few cohorts however many buckets it spans.
    """
    half_keys = unresolved.select(
        "doc_id", "n_shingles", "component", explode("halves").alias("half")
    )
    cohort_by_key = aggregate_for_skew_join(
        half_keys,
        "half",
        mode("component", deterministic=True).alias("cohort"),
        _has_multiple_components(),
    )
    return (
        half_keys.join(cohort_by_key.filter("several"), "half")
        .drop("half", "several")
        .distinct()
    )


def _find_cross_component_edges(
    cohorts: DataFrame, shingle_sets: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    """Find edges between each cohort's components. Members outside the largest one probe all others, tile by tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, min_percent)

    tiles = _assign_tiles(cohorts, shingle_sets, tile_shingles)
    return tiles.groupBy("cohort", "row", "column").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _assign_tiles(
    cohorts: DataFrame, shingle_sets: DataFrame, tile_shingles: int
) -> DataFrame:
    """Partition each cohort into a grid, so each probe (outside the largest component) shares one tile with each member."""
    is_outside_largest = col("component") != col("cohort")

    def count_blocks(n_shingles: Column) -> Column:
        return floor(F.sum(n_shingles) / tile_shingles).cast("int") + 1

    def hash_to_block(count_col: str) -> Column:
        return pmod(F.hash("doc_id"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    effective_size = greatest("n_shingles", lit(tile_shingles / TILE_DOCUMENTS))
    grids = aggregate_for_skew_join(
        cohorts,
        "cohort",
        count_blocks(when(is_outside_largest, effective_size)).alias("rows"),
        count_blocks(effective_size).alias("columns"),
    )
    members = _hint_shuffle_hash(cohorts.join(grids, "cohort")).join(
        shingle_sets, "doc_id"
    )
    sides = members.withColumn(
        "probes",
        explode(when(is_outside_largest, lit([True, False])).otherwise(lit([False]))),
    )
    is_probe = col("probes")
    sides = sides.withColumn(
        "across", when(is_probe, col("columns")).otherwise(col("rows"))
    )
    return sides.withColumn("other", explode_blocks("across")).select(
        "cohort",
        when(is_probe, hash_to_block("rows")).otherwise(col("other")).alias("row"),
        when(is_probe, col("other"))
        .otherwise(hash_to_block("columns"))
        .alias("column"),
        "probes",
        "component",
        "shingles",
    )


def _find_edges_in_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare each probe with all non-probe rows, emitting only edges not already implied by earlier ones."""
    shingle_sets = tile["shingles"].combine_chunks()
    codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    is_probe = tile["probes"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    candidates = np.flatnonzero(~is_probe)
    candidate_codes = codes[np.repeat(~is_probe, sizes)]
    candidate_starts = np.cumsum(sizes[candidates]) - sizes[candidates]

    edges = []
    for probe in np.flatnonzero(is_probe):
        if (labels[candidates] != labels[probe]).any():
            in_probe = np.zeros(len(codes), bool)
            in_probe[codes[starts[probe] : starts[probe] + sizes[probe]]] = True
            overlaps = np.add.reduceat(
                in_probe.take(candidate_codes), candidate_starts, dtype=np.int64
            )
            matches = candidates[
                _meets_similarity_threshold(
                    overlaps, sizes[probe], sizes[candidates], min_percent
                )
            ]
            merged_labels = np.setdiff1d(labels[matches], labels[probe])
            edges += [(labels[probe], label) for label in merged_labels]
            labels[np.isin(labels, merged_labels)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    joined = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("other_id", "others"), "other_id"
    )
    sizes = [
        F.size(column).cast("bigint")
        for column in (array_intersect("shingles", "others"), "shingles", "others")
    ]
    return joined.filter(_meets_similarity_threshold(*sizes, min_percent)).select(
        "doc_id", "other_id"
    )


def _compute_shingle_sets(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
    words = TokenizedTexts.of(texts)
    begins, ends, window_counts = words.windows(shingle_words)
    hashes = words.run_hashes(begins, ends)
    bounds = np.concatenate([[0], np.cumsum(window_counts)])
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, bounds))


def _compute_shingle_lists(
    texts: list[bytes], shingle_words: int
) -> dict[str, pa.Array]:
    shingles, counts = _compute_shingle_sets(texts, shingle_words)
    return {"shingles": to_list_array(shingles.view(np.int64), counts)}


def _compute_minhash_sketch(
    texts: list[bytes], shingle_words: int, banding: LshBanding
) -> dict[str, np.ndarray | pa.Array]:
    shingles, counts = _compute_shingle_sets(texts, shingle_words)
    has_shingles = counts > 0
    starts = (np.cumsum(counts) - counts)[has_shingles]
    fingerprints = np.zeros(len(texts), np.uint64)
    fingerprints[has_shingles] = np.add.reduceat(shingles, starts)
    half_keys = banding.half_keys(shingles, starts).ravel().view(np.int64)
    return {
        "n_shingles": counts,
        "fingerprint": fingerprints.view(np.int64),
        "halves": to_list_array(half_keys, has_shingles * banding.halves),
    }
