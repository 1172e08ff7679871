"""Exact top-k inner product search using a table of distances to pivots (LAESA: Mico et al., 1994).

An extra coordinate projects all vectors onto a sphere, reducing maximum inner product search to nearest neighbour
search (Bachrach et al., 2014). By the triangle inequality, each pivot then gives a lower bound on the distance.
Candidates are scored in order of their tightest bound until none of the remaining ones can enter the top k.

Rows are assigned to the cell of their nearest pivot, and the ordered cells are split into shards. Each query takes
its k-th best score in a sample as a threshold and is routed only to the shards of cells whose distance ranges could
reach it. The index table is shuffled once; each task loads one shard at a time and streams its queries against it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from reviewmill.llm.words import to_list_array, concat_ranges
from reviewmill.sources.storage import materialize_for_application

NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 4096
SHARD_ROWS = 8192

# Bounds are relaxed by this fraction of the radii, which is well above their floating-point rounding error.
_BOUND_TOLERANCE = 1e-5
_INITIAL_BATCH_SIZE = 128
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class CellBounds:
    """Ids and row counts of non-empty cells, with their min (``low``) and max (``high``) distance to each pivot."""

    numbers: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, index_df: DataFrame, pivots: int) -> CellBounds:
        grouped = index_df.select(
            "cell", posexplode("distances").alias("pivot", "distance")
        ).groupBy("cell", "pivot")
        stats = sorted(
            grouped.agg(F.count("*"), F.min("distance"), F.max("distance")).collect()
        )
        cell_ids, _, sizes, low, high = (
            np.array(stats).reshape(-1, max(pivots, 1), 5).transpose(2, 0, 1)
        )
        return cls(
            cell_ids[:, 0].astype(np.int64), sizes[:, 0].astype(np.int64), low, high
        )

    @property
    def starts(self) -> np.ndarray:
        """The starting row offset of each cell."""
        return np.cumsum(self.sizes) - self.sizes


@dataclass(frozen=True)
class PivotIndex:
    """Vectors and their pivot distances, materialized in shared storage until the application ends."""

    table: DataFrame
    pivots: np.ndarray
    radius: float
    cells: CellBounds
    sample: pa.Table

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = NUM_PIVOTS,
        sample_size: int = PIVOT_SAMPLE_SIZE,
    ) -> PivotIndex:
        """Build an index over ``vec_id`` and ``vector``, selecting pivots from at most ``sample_size`` sampled rows.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
        empty ones, are zero-padded. Duplicate rows count once, and other columns are ignored.
        """
        valid_df = _filter_valid_vectors(vectors)
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        n_rows, width, max_squared_norm = valid_df.agg(
            F.count("*"), F.max(size("vector")), F.max(squared_norm)
        ).first()
        radius, width = float(np.sqrt(max_squared_norm or 0.0)), width or 0

        sample_key = pmod(xxhash64("vec_id"), max(n_rows, 1))
        sample = (
            valid_df.filter(sample_key < 2 * sample_size)
            .orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()
        )
        pivot_points = _sample_farthest_points(
            _project_to_unit_sphere(
                _to_matrix(sample["vector"].combine_chunks(), width), radius
            ),
            pivots,
        )

        def compute_distances(column: pa.Array) -> pa.Array:
            distances = _compute_pivot_distances(
                _project_to_unit_sphere(_to_matrix(column, width), radius), pivot_points
            )
            return to_list_array(
                distances.ravel(), np.full(len(distances), len(pivot_points))
            )

        index_df = valid_df.withColumn(
            "distances", arrow_udf(compute_distances, "array<float>")("vector")
        )
        cell = array_position("distances", array_min("distances"))
        index_df = materialize_for_application(
            index_df.withColumns(
                {"cell": cell, "salt": xxhash64(monotonically_increasing_id())}
            )
        )
        return cls(
            index_df,
            pivot_points,
            radius,
            CellBounds.of(index_df, len(pivot_points)),
            sample,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Return up to ``k`` rows with the highest inner product per query. Queries use the same schema as vectors.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id.
        Scores are doubles, so they are exact for integer vectors up to 2**53. Queries that ``build`` would drop
        return no rows, and an id with several vectors gets its highest score.
        """
        cell_ids, starts, sizes = map(
            lit, (self.cells.numbers, self.cells.starts, self.cells.sizes)
        )
        cell_index = array_position(cell_ids, col("cell")).cast("int") - 1
        position = starts[cell_index] + pmod("salt", sizes[cell_index])
        candidates = self.table.select(
            "vec_id", "vector", "distances", floor(position / shard_rows).alias("shard")
        )
        combined_df = candidates.unionByName(
            self.route(queries, k, skip_own_id, shard_rows), allowMissingColumns=True
        )

        # Shards are only a few megabytes but CPU-heavy. An explicit partition count stops Spark coalescing by size.
        combined_df = combined_df.repartition(
            4 * (int(self.cells.sizes.sum()) // shard_rows + 1), "shard"
        )
        search_partition = partial(
            _search_shards,
            pivots=self.pivots,
            radius=self.radius,
            k=k,
            skip_own_id=skip_own_id,
        )
        matches_df = combined_df.sortWithinPartitions(
            "shard", isnull("distances")
        ).mapInArrow(search_partition, _RESULT_SCHEMA)
        max_scores_df = (
            matches_df.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return max_scores_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def route(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Pair each query with every ``shard`` that may hold a top-``k`` match. ``floor`` lower-bounds their scores."""
        pivots = self.pivots
        radius = self.radius
        cells = self.cells
        width = self.pivots.shape[1] - 1
        sample_ids, unique_indices = np.unique(
            self.sample["vec_id"].to_numpy(), return_index=True
        )
        sample = _to_matrix(self.sample["vector"].combine_chunks(), width)[
            unique_indices
        ]
        first_shards = cells.starts // shard_rows
        last_shards = (cells.starts + cells.sizes - 1) // shard_rows

        def plan_routes(query_ids: pa.Array, vectors: pa.Array) -> pa.Array:
            plans = []
            for query_id, query in zip(
                query_ids.to_numpy(), _to_matrix(vectors, width)
            ):
                scores = (sample @ query)[(sample_ids != query_id) | (not skip_own_id)]
                min_score = (
                    np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
                )
                min_score -= _BOUND_TOLERANCE * np.linalg.norm(query) * radius
                cell_mask = (
                    compute_score_upper_bounds(
                        query, cells.low.T, pivots, radius, cells.high.T
                    )
                    >= min_score
                )
                # Adjacent cells may share a shard, which must be listed only once.
                last = last_shards[cell_mask]
                first = np.maximum(
                    first_shards[cell_mask], np.append(-1, last)[:-1] + 1
                )
                plans.append(
                    (min_score, list(zip(first[first <= last], last[first <= last])))
                )
            spans_type = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()}))
            return pa.array(
                plans, pa.struct({"floor": pa.float64(), "spans": spans_type})
            )

        plan_udf = arrow_udf(
            plan_routes,
            "floor double, spans array<struct<first: bigint, last: bigint>>",
        )
        planned_df = _filter_valid_vectors(queries).withColumn(
            "plan", plan_udf.asNondeterministic()("vec_id", "vector")
        )
        spans_df = planned_df.select(
            "vec_id", "vector", "plan.floor", inline("plan.spans")
        )
        return spans_df.select(
            "vec_id",
            "vector",
            "floor",
            explode(sequence("first", "last")).alias("shard"),
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<double>")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return typed_df.filter(col("vec_id").isNotNull() & is_finite)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``. Extra components would be multiplied by zero."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _project_to_unit_sphere(matrix: np.ndarray, radius: float) -> np.ndarray:
    """Scale the rows by 1 / radius and append a coordinate that gives each row unit norm."""
    scaled = matrix / (radius or 1.0)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between points and pivots, both of which must have unit norm."""
    return np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0)).astype(np.float32)


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` points, each the farthest from those already selected."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < min(count, len(points)):
        selected.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, _compute_pivot_distances(points, points[selected[-1:]])[:, 0]
        )
    return points[selected]


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    radius: float,
    k: int,
    skip_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k matches per shard. Input must be sorted by shard, with candidates before queries."""
    width, loaded_shard = pivots.shape[1] - 1, None
    for (shard, is_query), group in groupby(
        _group_by_shard_and_side(batches), itemgetter(0)
    ):
        if not is_query:
            shard_batch = pa.concat_batches([batch for _, batch in group])
            loaded_shard = shard
            ids = shard_batch["vec_id"].to_numpy()
            candidates = _to_matrix(shard_batch["vector"], width)
            distances = (
                shard_batch["distances"]
                .flatten()
                .to_numpy()
                .reshape(len(ids), len(pivots))
                .T.copy()
            )
            continue
        for _, queries in group if shard == loaded_shard else ():
            matches, empty_top_k = [], (ids[:0], np.empty(0))
            query_ids = queries["vec_id"].to_numpy()
            min_scores = queries["floor"].to_numpy()
            for query_id, min_score, query in zip(
                query_ids, min_scores, _to_matrix(queries["vector"], width)
            ):
                upper_bounds = compute_score_upper_bounds(
                    query, distances, pivots, radius
                )
                upper_bounds[
                    (upper_bounds < min_score) | ((ids == query_id) & skip_own_id)
                ] = -np.inf
                top_ids, scores = scan_in_bound_order(
                    query, candidates, ids, upper_bounds, k, empty_top_k, min_score
                )
                matches.append((np.full(len(scores), query_id), top_ids, scores))
            yield pa.record_batch(
                list(map(np.concatenate, zip(*matches))),
                ["query_id", "vec_id", "score"],
            )


def _group_by_shard_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["distances"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield divmod(int(keys[start]), 2), batch[start:end]


def compute_score_upper_bounds(
    query: np.ndarray,
    distances: np.ndarray,
    pivots: np.ndarray,
    radius: float,
    max_distances: np.ndarray | None = None,
) -> np.ndarray:
    """Return an upper bound on the query's inner product with each candidate, computed from pivot distances.

    If ``max_distances`` is given, each column covers all candidates between ``distances`` and ``max_distances``.
    """
    query_norm = np.linalg.norm(query)
    query_distances = _compute_pivot_distances(
        np.append(query / (query_norm or 1.0), 0.0 if query_norm else 1.0)[None], pivots
    ).T
    gaps = np.abs(
        (
            distances
            if max_distances is None
            else np.clip(query_distances, distances, max_distances)
        )
        - query_distances
    )
    distance_lower_bounds = np.maximum(
        gaps.max(axis=0, initial=0).astype(np.float64) - _BOUND_TOLERANCE, 0
    )
    return query_norm * radius * (1 + _BOUND_TOLERANCE - distance_lower_bounds**2 / 2)


def scan_in_bound_order(
    query: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
    best: tuple[np.ndarray, np.ndarray],
    min_score: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidates into ``best``, the current top-k ids and scores, skipping those with an upper bound of -inf.

    Candidates are scored in growing batches, by descending upper bound, until none can reach the k-th score.
    Scores below ``min_score`` are discarded.
    """
    order = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds > -np.inf)]
    offset = 0
    batch_size = max(k, _INITIAL_BATCH_SIZE)
    while offset < len(order):
        threshold = best[1][-1] if len(best[1]) == k else min_score
        batch = order[offset : offset + batch_size]
        batch = batch[upper_bounds[batch] >= threshold]
        if not len(batch):
            break
        scores = candidates.take(batch, axis=0) @ query
        meets_threshold = scores >= threshold
        if meets_threshold.any():
            best = _top_k(
                np.append(best[0], ids[batch[meets_threshold]]),
                np.append(best[1], scores[meets_threshold]),
                k,
            )
        offset = offset + batch_size
        batch_size = 4 * batch_size
    return best


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]
