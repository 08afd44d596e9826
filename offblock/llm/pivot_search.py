"""Exact top-k inner product search using a pivot distance index (iDistance; Jagadish et al., 2005).

Each vector x is keyed by its nearest pivot p and its distance r from it. For a query q, the triangle
inequality gives |q - x| >= ||q - p| - r|. Combined with q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, this gives
an upper bound on the scores in an annulus around the pivot. A second bound is q.x <= q.p + |q| r.

Each pivot's vectors are hash-partitioned into cells of bounded size. A query first searches one cell of
its nearest pivot to get a score threshold, then prunes the pivots whose upper bound is below it. Within
a cell, annuli are scanned in descending order of upper bound until the rest can be pruned. Queries are
shuffled in blocks, and only the pivots are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.arrays import lengths_to_offsets, run_offsets, to_lists, to_matrix
from offblock.llm.frames import is_finite_vector, repartition_and_group
from offblock.plans.checkpoints import scratch_folder

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_ROWS_AT_ONCE = 1024
_KMEANS_PASSES = 5

# Relative tolerance added to the upper bounds to allow for floating-point rounding error.
_SLACK = 1e-6


def quantize(vector: str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double"))),
    )


@dataclass(frozen=True)
class PivotIndex:
    """Indexed vectors on shared storage, with each pivot's cell count, distance range and maximum norm."""

    keyed: DataFrame
    pivots: np.ndarray
    cells: np.ndarray
    reach: np.ndarray
    annulus_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        cell_rows: int = 2048,
        annulus_rows: int = 128,
        max_pivots: int = 4096,
        sample_rows: int = 32_768,
    ) -> PivotIndex:
        """Build an index over ``vectors``, which has an integer ``vec_id`` and an integer array ``vector``.

        Pivots are k-means centroids of about ``sample_rows`` vectors. They affect performance, not results.
        Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
        Duplicate rows are separate candidates. Other columns are ignored.
        """
        spark = vectors.sparkSession
        vectors = _filter_valid_vectors(vectors)
        n_rows, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample = (
            vectors.sample(min(1.0, sample_rows / max(n_rows, 1)), seed=0)
            .select("vector")
            .toArrow()
        )
        pivots = _k_means(
            to_matrix(sample["vector"], n_dims or 1),
            min(max_pivots, 1 + 2 * n_rows // cell_rows),
        )

        index_path = scratch_folder(spark)
        _with_key(vectors, pivots).write.parquet(index_path)
        keyed = spark.read.parquet(index_path)
        cell_counts = np.zeros(len(pivots), np.int64)
        extents = np.zeros((3, len(pivots)))
        pivot_stats = keyed.groupBy("pivot").agg(
            F.count("*"), F.min("distance"), F.max("distance"), F.max("norm")
        )
        for pivot, size, *extent in pivot_stats.collect():
            cell_counts[pivot], extents[:, pivot] = math.ceil(size / cell_rows), extent
        return cls(keyed, pivots, cell_counts, extents, annulus_rows)

    def search(self, queries: DataFrame, k: int, block_rows: int = 4096) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k rows, excluding its own id.

        ``queries`` has the same schema and null handling as the indexed table. Ties go to the smaller id,
        and scores are clamped to the range of a long. Identical queries are deduplicated;
        different vectors that share an id are ranked separately, each from 1.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        scratch_dir = scratch_folder(queries.sparkSession)
        truncated = (
            _filter_valid_vectors(queries)
            .withColumn("vector", F.slice("vector", 1, self.pivots.shape[1]))
            .distinct()
        )
        keyed_queries = _with_key(truncated, self.pivots).withColumn(
            "asked", F.xxhash64("vec_id", "vector")
        )
        initial_cell = F.struct(
            "pivot", self._cell_of(F.col("asked")).alias("cell")
        ).alias("home")
        keyed_queries.select(
            F.col("vec_id").alias("query_id"), "asked", "vector", initial_cell
        ).write.parquet(f"{scratch_dir}/queries")
        keyed_queries = spark.read.parquet(f"{scratch_dir}/queries")
        n_blocks = max(1, math.ceil(keyed_queries.count() / block_rows))

        initial_probes = keyed_queries.select(
            "*", "home.*", F.lit(-math.inf).alias("to_beat")
        )
        self._visit(initial_probes, k, n_blocks).write.parquet(f"{scratch_dir}/first")
        initial_matches = spark.read.parquet(f"{scratch_dir}/first")
        query_keys = ["query_id", "asked"]
        thresholds = initial_matches.groupBy(*query_keys).agg(
            F.when(F.count("*") == k, F.min("score").cast("double")).alias("to_beat")
        )
        probes = self._with_cells_in_reach(
            keyed_queries.join(thresholds, query_keys, "left").fillna(
                -math.inf, ["to_beat"]
            )
        )
        candidates = initial_matches.union(
            self._visit(probes.where("struct(pivot, cell) != home"), k, n_blocks)
        )

        rank = F.row_number().over(
            Window.partitionBy(*query_keys).orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)

    def _cell_of(self, hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(np.maximum(self.cells, 1))[F.col("pivot")])

    def _with_cells_in_reach(self, queries: DataFrame) -> DataFrame:
        pivots = self.pivots
        extents = self.reach
        non_empty = self.cells > 0

        @F.arrow_udf("array<int>")
        def find_candidate_pivots(vectors: pa.Array, to_beat: pa.Array) -> pa.Array:
            chunks = []
            for start in range(0, len(vectors), _ROWS_AT_ONCE):
                rows = slice(start, start + _ROWS_AT_ONCE)
                bounds = _score_upper_bounds(
                    to_matrix(vectors[rows], pivots.shape[1]), pivots, *extents
                )
                is_candidate = non_empty & (bounds >= to_beat[rows].to_numpy()[:, None])
                chunks.append(
                    to_lists(
                        np.nonzero(is_candidate)[1].astype(np.int32),
                        lengths_to_offsets(is_candidate.sum(axis=1)),
                    )
                )
            return pa.concat_arrays(chunks)

        cell_ids = F.sequence(F.lit(0), F.lit(self.cells)[F.col("pivot")] - 1)
        query_pivots = queries.withColumn(
            "pivot", F.explode(find_candidate_pivots("vector", "to_beat"))
        )
        return query_pivots.withColumn("cell", F.explode(cell_ids))

    def _visit(self, probes: DataFrame, k: int, n_blocks: int) -> DataFrame:
        """Return each query's top k rows per probed cell. A cell is replicated for each query block that probes it."""
        pivots = self.pivots
        annulus_rows = self.annulus_rows

        def search_cell(cell: pa.Table, block: pa.Table) -> pa.Table:
            return _search_cell(
                cell, block, pivots[block["pivot"][0].as_py()], k, annulus_rows
            )

        group_keys = ["pivot", "cell", "block"]
        n_groups = int(self.cells.sum()) * n_blocks
        probes = probes.withColumn(
            "block", F.pmod(F.xxhash64("asked"), F.lit(n_blocks))
        )
        probes = probes.select(*group_keys, "query_id", "asked", "vector", "to_beat")
        cells = self.keyed.withColumn(
            "cell", self._cell_of(F.xxhash64("vec_id", "distance"))
        )
        cells = cells.join(probes.select(*group_keys).distinct(), ["pivot", "cell"])
        cogrouped = repartition_and_group(cells, n_groups, *group_keys).cogroup(
            repartition_and_group(probes.toDF(*probes.columns), n_groups, *group_keys)
        )
        return cogrouped.applyInArrow(
            search_cell, "query_id long, asked long, vec_id long, score long"
        )


def _search_cell(
    cell: pa.Table, block: pa.Table, pivot: np.ndarray, k: int, annulus_rows: int
) -> pa.Table:
    """Scan the cell's annuli by descending upper bound for each query, until none can improve its top k."""
    cell = cell.sort_by("distance")
    vectors = to_matrix(cell["vector"], len(pivot))
    queries = to_matrix(block["vector"], len(pivot))
    ids = cell["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    to_beat = block["to_beat"].to_numpy()
    starts = np.arange(0, len(cell), annulus_rows)
    distances = cell["distance"].to_numpy()
    outer_radii = np.maximum.reduceat(distances, starts)
    max_norms = np.maximum.reduceat(cell["norm"].to_numpy(), starts)
    bounds = _score_upper_bounds(
        queries, pivot[None], distances[starts], outer_radii, max_norms
    )

    top_k = _TopK(len(queries), k)
    for annulus, query_idx in _iter_candidate_annuli(bounds, to_beat, top_k):
        rows = slice(starts[annulus], starts[annulus] + annulus_rows)
        scores = _inner_products(queries[query_idx], vectors[rows])
        top_k.offer(
            query_idx, scores, ids[rows], ids[rows] != query_ids[query_idx, None]
        )
    query_idx, rank_idx = np.nonzero(top_k.filled & (top_k.scores >= to_beat[:, None]))
    matches = {
        "vec_id": top_k.ids[query_idx, rank_idx],
        "score": top_k.scores[query_idx, rank_idx],
    }
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "asked": block["asked"].to_numpy()[query_idx],
            **matches,
        }
    )


class _TopK:
    """Running top-k candidates for each query."""

    def __init__(self, n_queries: int, k: int):
        self.scores, self.ids = np.zeros((2, n_queries, k), np.int64)
        self.filled = np.zeros((n_queries, k), bool)

    def kth_scores(self) -> np.ndarray:
        return np.where(self.filled[:, -1], self.scores[:, -1], -np.inf)

    def offer(
        self,
        query_idx: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        is_valid: np.ndarray,
    ) -> None:
        current = (self.scores, self.ids, self.filled)
        incoming = (scores, np.broadcast_to(ids, scores.shape), is_valid)
        scores, ids, filled = merged = [
            np.hstack([old[query_idx], new]) for old, new in zip(current, incoming)
        ]
        top_idx = np.lexsort((ids, ~scores, ~filled))[:, : self.ids.shape[1]]
        for old, new in zip(current, merged):
            old[query_idx] = np.take_along_axis(new, top_idx, axis=1)


def _iter_candidate_annuli(
    bounds: np.ndarray, to_beat: np.ndarray, top_k: _TopK
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (annulus, query indices) in best-first order, skipping annuli that cannot tie a query's k-th score."""
    for next_annuli in np.argsort(-bounds, axis=1).T:
        is_active = bounds[np.arange(len(bounds)), next_annuli] >= np.maximum(
            to_beat, top_k.kth_scores()
        )
        for annulus in np.unique(next_annuli[is_active]):
            yield annulus, np.flatnonzero(is_active & (next_annuli == annulus))


def _score_upper_bounds(
    queries: np.ndarray,
    pivots: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus, given its radii and maximum vector norm."""
    queries = queries.astype(np.float64)
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    pivot_distances = _pairwise_distances(queries, pivots)
    min_distances = np.maximum(
        0, np.maximum(inner_radii - pivot_distances, pivot_distances - outer_radii)
    )
    bounds = np.minimum(
        (norms**2 + max_norms**2 - min_distances**2) / 2,
        queries @ pivots.T + norms * outer_radii,
    )
    return np.maximum(
        bounds + _SLACK * (norms + max_norms + pivot_distances) ** 2, _LOWEST
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer rows, using float64 when lossless and Python integers otherwise."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if np.abs(left_float).max() * np.abs(right_float).max() * left.shape[1] < 2**53:
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, 1 + len(points) // _ROWS_AT_ONCE)
    return np.concatenate(
        [_pairwise_distances(batch, pivots).argmin(axis=1) for batch in batches]
    )


def _k_means(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    points = (
        np.unique(sample, axis=0).astype(np.float64)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    pivots = np.random.default_rng(0).permutation(points)[:n_pivots]
    for _ in range(_KMEANS_PASSES):
        nearest = _find_nearest_pivots(points, pivots)
        order = np.argsort(nearest)
        cluster_offsets = run_offsets(nearest[order])
        pivots = (
            np.add.reduceat(points[order], cluster_offsets[:-1])
            / np.diff(cluster_offsets)[:, None]
        )
    return pivots


def _with_key(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("pivot int, distance double, norm double")
    def compute_index_key(batch: pa.Array) -> pa.Array:
        points = to_matrix(batch, pivots.shape[1]).astype(np.float64)
        nearest = _find_nearest_pivots(points, pivots).astype(np.int32)
        columns = [
            nearest,
            np.linalg.norm(points - pivots[nearest], axis=1),
            np.linalg.norm(points, axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["pivot", "distance", "norm"])

    return vectors.withColumn("key", compute_index_key("vector")).select(
        "vec_id", "vector", "key.*"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
