"""Embedding deduplication using random-hyperplane LSH (Charikar, 2002), exact cosines and connected components.

Two vectors at angle a fall on the same side of a random hyperplane with probability 1 - a/pi. The
sign bits of several hyperplanes form a signature, and vectors that share a signature in any hash
table are candidate pairs. Signature length grows with the corpus to keep buckets small, and the
number of tables grows with it to keep recall constant.

Identical vectors are hashed once, and embeddings are never shuffled to singleton buckets. Large
buckets are split into tiles of bounded size, and each tile returns link counts and a spanning forest
instead of pairs. This keeps hot buckets and heavily duplicated vectors from skewing a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.arrays import run_offsets, to_lists, to_matrix
from offblock.llm.components import connected_components
from offblock.llm.frames import (
    choose_group_count,
    is_finite_vector,
    skew_aware_left_join,
    repartition_and_group,
)
from offblock.plans.checkpoints import materialize
from offblock.plans.crowds import HotKeyBuckets

_FEWEST_BITS, _MOST_BITS = 8, 40
_VECTORS_PER_GROUP = 2048
_SIGNATURE_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9

# Extra bits beyond one bucket per vector. They require more tables, but signatures are far smaller than vectors.
_SPARE_BITS = 2

# Quantization scale for vectors and hyperplanes, which makes their dot products exact on any machine.
_GRID = 1 << 16


def find_similar_vector_groups(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    lane_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if they have the same non-null ``label`` and the cosine similarity of their
    ``embedding`` is at least ``threshold``. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Pairs below it are never linked. Each
    component is identified by its smallest id, which is marked as ``kept``.

    Null vectors, zero vectors and vectors with a null or non-finite element have no links. Neither do
    rows with a null id, which get a null ``component_id`` and are kept. Shorter vectors are zero-padded.
    Duplicate rows are preserved and link to each other. Rows that share an id may end up in one component.
    Other columns are ignored. Each tile compares at most about ``lane_rows`` squared pairs.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    df = vectors_df.select(F.col("vec_id").cast("long"), "label", "embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite_vector("embedding")
    )
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    df = df.withColumn(
        "content",
        F.when(is_valid & F.exists("embedding", lambda x: x != 0), content_hash),
    )
    distinct_df = materialize(
        df.where("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in ("label", "embedding")),
        )
    )
    n_distinct, n_dims, max_copies = distinct_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.max("copies")
    ).first()
    planes = Hyperplanes.for_recall(n_distinct, n_dims or 1, threshold, recall, seed)

    def compare_batch(batch: pa.Table) -> pa.Table:
        return _compare_within_tiles(batch, planes, threshold)

    n_batches = choose_group_count(df, n_distinct, _VECTORS_PER_GROUP)
    tiles_df = _assign_tiles(distinct_df, n_distinct, planes, lane_rows, n_batches)
    matches_df = materialize(
        repartition_and_group(tiles_df, n_batches, "parcel").applyInArrow(
            compare_batch, "node long, links long, root long"
        )
    )
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = connected_components(matches_df.select("node", "root"))
    components_df = (
        distinct_df.join(link_counts_df, "node", "left")
        .join(roots_df, "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, node) AS component_id",
        )
    )
    valid_df = df.where("content IS NOT NULL").select("vec_id", "content")
    clustered_df = skew_aware_left_join(
        valid_df, components_df, "content", max_copies or 0
    ).select("vec_id", "n_links", "component_id")
    invalid_df = df.where("content IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplanes for LSH, stored as normal vectors in an array of shape (dimensions, tables, bits)."""

    normals: np.ndarray

    @classmethod
    def for_recall(
        cls, n_vectors: int, n_dims: int, threshold: float, recall: float, seed: int
    ) -> Hyperplanes:
        n_bits = min(
            max(n_vectors.bit_length() + _SPARE_BITS, _FEWEST_BITS), _MOST_BITS
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
        n_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        return cls(
            np.rint(
                np.random.default_rng(seed).standard_normal((n_dims, n_tables, n_bits))
                * _GRID
            )
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Compute an integer signature per vector and hash table. Expects the output of ``scaled``."""
        batches = np.array_split(
            np.rint(vectors * _GRID), 1 + len(vectors) // _SIGNATURE_BATCH_SIZE
        )
        bit_values = 1 << np.arange(self.normals.shape[2])
        return np.concatenate(
            [
                (np.tensordot(batch, self.normals, 1) > 0) @ bit_values
                for batch in batches
            ]
        )

    def scaled(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert embeddings to a float64 matrix with all absolute values below 1.

        Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        """
        vectors = to_matrix(embeddings, len(self.normals)).astype(np.float64)
        return np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _assign_tiles(
    distinct_df: DataFrame,
    n_distinct: int,
    planes: Hyperplanes,
    lane_rows: int,
    n_batches: int,
) -> DataFrame:
    """Replicate each vector to every tile it belongs to.

    Each bucket is salted into sub-buckets (``lane``), and a tile is a pair of sub-buckets. Small tiles
    are grouped into batches (``parcel``), while each tile of a large bucket gets its own batch.
    """

    @F.arrow_udf("array<long>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        signatures = planes.signatures(planes.scaled(embeddings))
        return to_lists(
            signatures.ravel(), np.arange(len(signatures) + 1) * signatures.shape[1]
        )

    # Ids may not be unique, so the join key also includes a short hash of the content.
    member_hash = F.xxhash64("content").alias("member")
    signatures_df = distinct_df.select(
        "node",
        member_hash,
        "label",
        F.posexplode(compute_signatures("embedding")).alias("table", "signature"),
    )
    bucketed_df = signatures_df.select(
        "node",
        "member",
        "table",
        F.xxhash64("label", "table", "signature").alias("bucket"),
    )
    n_salts = F.ceil(F.col("size") / lane_rows)
    members_df = (
        _with_bucket_size(bucketed_df, n_distinct)
        .where("size > 1")
        .join(
            distinct_df.select("node", member_hash, "label", "copies", "embedding"),
            ["node", "member"],
        )
        .withColumn("lane", F.pmod("member", n_salts))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .withColumns(
            {"low": F.least("lane", "facing"), "high": F.greatest("lane", "facing")}
        )
    )
    tile_id = F.xxhash64("bucket", "low", "high")
    batch_id = (
        F.when(F.col("size") * 8 > lane_rows, tile_id)
        .otherwise(F.pmod(tile_id, F.lit(n_batches)))
        .alias("parcel")
    )
    return members_df.select(
        batch_id, "label", "table", "low", "high", "lane", "node", "copies", "embedding"
    )


def _with_bucket_size(bucketed_df: DataFrame, n_distinct: int) -> DataFrame:
    """Add each bucket's row count as ``size``.

    Regular buckets are counted with a window in a single sort. Hot buckets are counted without shuffling their rows.
    """
    hot_keys = HotKeyBuckets.of(bucketed_df, ["bucket"], at_most=n_distinct)
    regular_df, hot_df = hot_keys.separate(bucketed_df)
    sized_df = regular_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("bucket"))
    )
    if not hot_keys:
        return sized_df
    hot_sizes_df = (
        hot_df.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    return sized_df.unionByName(
        skew_aware_left_join(hot_df, hot_sizes_df, "bucket").fillna(1, ["size"])
    )


def _compare_within_tiles(
    batch: pa.Table, planes: Hyperplanes, threshold: float
) -> pa.Table:
    """Compare the vectors in each tile and return a row for each vector that gains links there.

    ``links`` is the number of newly linked rows, and ``root`` is the smallest id connected to the vector in the tile.
    Buckets are shuffled by hash, but regrouped here by label, table and signature to resolve hash collisions.
    """
    vectors = planes.scaled(batch["embedding"])
    row_idx = np.arange(len(batch))
    signatures = planes.signatures(vectors)
    batch = batch.drop_columns("embedding").append_column(
        "signature", [signatures[row_idx, batch["table"].to_numpy()]]
    )
    tile_key = ["label", "table", "signature", "low", "high"]
    order = pc.sort_indices(
        batch, [(name, "ascending") for name in [*tile_key, "lane"]]
    ).to_numpy()
    batch, vectors, signatures = batch.take(order), vectors[order], signatures[order]
    tile_offsets = run_offsets(*(batch[name].to_numpy() for name in tile_key))
    tables, low_salts, high_salts, salts, nodes, copies = (
        batch[name].to_numpy()
        for name in ("table", "low", "high", "lane", "node", "copies")
    )
    norms = np.linalg.norm(vectors, axis=1)

    # Most tiles contain just two dissimilar vectors, so filter those out in one vectorized pass.
    first = tile_offsets[:-1]
    last = tile_offsets[1:] - 1
    cosines = np.einsum("ij,ij->i", vectors[first], vectors[last]) / (
        norms[first] * norms[last]
    )
    is_candidate = (last - first > 1) | (cosines >= threshold - _ROUNDING_TOLERANCE)

    link_counts = np.zeros(len(batch), np.int64)
    parents = np.arange(len(batch))
    for start, end in zip(
        first[is_candidate].tolist(), (last[is_candidate] + 1).tolist()
    ):
        split = start + np.searchsorted(salts[start:end], high_salts[start])
        left = slice(start, end if low_salts[start] == high_salts[start] else split)
        right = slice(split, end)
        src, dst = np.nonzero(
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        src, dst = src + left.start, dst + right.start
        src, dst = src[src < dst], dst[src < dst]
        # Deduplicate pairs across tables by counting each only in the first table where it collides.
        for earlier_table in range(tables[start] if len(src) else 0):
            no_collision = (
                signatures[src, earlier_table] != signatures[dst, earlier_table]
            )
            src, dst = src[no_collision], dst[no_collision]
        if len(src):
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            parents[start:end] = start + _find_component_roots(
                src - start, dst - start, end - start
            )
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": _min_per_group(nodes, parents)[has_links],
        }
    )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using hooking and pointer jumping."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents


def _min_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    group_mins = values.copy()
    np.minimum.at(group_mins, groups, values)
    return group_mins[groups]
