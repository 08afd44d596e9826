"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d if and only if their balls of radius d/2 share a *variant*.
Each distinct fingerprint emits its ball (2,081 variants for d = 4), and a shuffle co-locates equal variants.

Variants are bucketed by XOR-folding them to a few bits. The fold is linear, so a ball spans a few dozen
buckets, and all its variants for one bucket are shuffled as a single row and expanded afterwards.
Exact duplicates share one fingerprint and ball, so the fingerprints per variant are bounded by the ball size.
"""

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.arrays import concat_ranges, run_offsets
from offblock.llm.components import connected_components
from offblock.llm.frames import skew_aware_left_join, repartition_and_group, unnest_row
from offblock.plans.checkpoints import materialize
from offblock.plans.crowds import num_shuffle_tasks
from offblock.plans.joins import SizedTable

_VARIANTS_PER_BUCKET = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_size: int = 4, seed: int = 42) -> Column:
    """Compute the SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time.
    A text with fewer than ``shingle_size`` words is a single shingle. Null or blank text returns 0.
    """

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        size = min(shingle_size, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    compute_fingerprint(content.as_py() or b"") for content in texts
                ),
                np.int64,
            )
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, which must be even.
    ``component_id`` is the smallest non-null id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint 0 and are linked as usual, as are rows with a null id.
    Duplicate rows are preserved. Other columns are ignored.
    """
    return _assign_components(docs, shingle_size, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    Ties, including groups whose ids are all null, are broken by row hash.
    """
    row_hash = F.xxhash64(F.struct("*").cast("string")).alias("row_hash")
    groups = _assign_components(docs, shingle_size, max_distance, row_hash)
    min_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias(
        "first"
    )
    canonical_keys = (
        groups.groupBy("root")
        .agg(min_key)
        .select(F.xxhash64("first.doc_id").alias("id_hash"), "first.row_hash")
    )
    keyed = docs.select(
        F.xxhash64("doc_id").alias("id_hash"), row_hash, F.struct("*").alias("row")
    )
    # Spark also drops duplicate rows map-side before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*canonical_keys.columns).orderBy("row_hash")
    )
    return unnest_row(
        keyed.withColumn("copy", row_number)
        .where("copy = 1")
        .join(canonical_keys, canonical_keys.columns)
        .select("row")
    )


def find_fingerprint_edges(fingerprints: SizedTable, max_distance: int) -> DataFrame:
    """Return edges (``low``, ``high``) giving the same connected components as all pairs within ``max_distance``."""
    df = fingerprints.rows
    masks = _hamming_ball_masks(max_distance // 2)
    n_buckets = max(
        4 * num_shuffle_tasks(df.sparkSession),
        fingerprints.n_rows * len(masks) // _VARIANTS_PER_BUCKET,
    )
    n_bits = n_buckets.bit_length()
    masks = masks[np.argsort(_xor_fold(masks, n_bits))]
    folded_masks = _xor_fold(masks, n_bits)

    def find_bucket_pairs(bucket: pa.Table) -> pa.Table:
        centres = bucket["fingerprint"].to_numpy().view(np.uint64)
        bucket_deltas = _xor_fold(centres, n_bits) ^ np.uint64(
            bucket["bucket"][0].as_py()
        )
        starts = np.searchsorted(folded_masks, bucket_deltas)
        counts = np.searchsorted(folded_masks, bucket_deltas, side="right") - starts
        source_fingerprints = np.repeat(centres, counts)
        return _find_colliding_pairs(
            source_fingerprints ^ masks[concat_ranges(starts, counts)],
            source_fingerprints,
        )

    folded = reduce(
        lambda a, b: a.bitwiseXOR(b),
        (F.shiftrightunsigned("fingerprint", n) for n in range(0, 64, n_bits)),
    )
    base_buckets = df.select(
        "fingerprint", folded.bitwiseAND((1 << n_bits) - 1).alias("home")
    )
    exploded = base_buckets.withColumn(
        "move", F.explode(F.lit(np.unique(folded_masks).astype(np.int64)))
    )
    exploded = exploded.select(
        "fingerprint", F.col("home").bitwiseXOR(F.col("move")).alias("bucket")
    )
    pairs = repartition_and_group(exploded, 1 << n_bits, "bucket").applyInArrow(
        find_bucket_pairs, "low long, high long"
    )
    return pairs.where(
        F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    )


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int, *extra_cols: Column
) -> DataFrame:
    """Compute each row's ``fingerprint``, ``component_id`` and ``root`` (its component's smallest fingerprint)."""
    if shingle_size < 1 or max_distance not in (0, 2, 4, 6):
        raise ValueError(
            "shingle_words must be positive, and max_distance one of 0, 2, 4 and 6"
        )
    hashed = materialize(
        docs.select(
            "doc_id",
            simhash(F.col("text"), shingle_size).alias("fingerprint"),
            *extra_cols
        )
    )
    distinct = SizedTable.of(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_fingerprint_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    root = F.coalesce("root", "fingerprint")
    with_roots = materialize(
        distinct.rows.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_aware_left_join(
        hashed,
        skew_aware_left_join(with_roots, component_ids, "root").drop("first_id"),
        "fingerprint",
    )


def _find_colliding_pairs(
    variants: np.ndarray, source_fingerprints: np.ndarray
) -> pa.Table:
    """Pair fingerprints that share a variant with the smallest of them, emitting each pair at most once per job.

    A pair can share several variants, but is emitted only for the canonical one: the lower fingerprint
    with every second differing bit flipped. If an even lower fingerprint shares that variant, both are
    linked to it, so connectivity is preserved by induction.
    """
    sorted_variants = np.sort(variants)
    duplicates = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    # Most variants have no collision. Prefilter them with a hash bitmap before the more expensive argsort.
    bitmap = np.zeros(1 << 20, bool)
    bitmap[_xor_fold(duplicates, 20)] = True
    candidate_idx = np.flatnonzero(bitmap[_xor_fold(variants, 20)])
    candidate_idx = candidate_idx[np.argsort(variants[candidate_idx])]
    variants = variants[candidate_idx]
    high = source_fingerprints[candidate_idx]
    group_offsets = run_offsets(variants)
    low = np.repeat(
        np.minimum.reduceat(high, group_offsets[:-1]), np.diff(group_offsets)
    )

    parity = diff_bits = low ^ high
    for shift in (1, 2, 4, 8, 16, 32):
        parity = parity ^ parity << np.uint64(shift)
    is_canonical = (diff_bits != 0) & (variants == low ^ (diff_bits & parity))
    return pa.table(
        {
            "low": low[is_canonical].view(np.int64),
            "high": high[is_canonical].view(np.int64),
        }
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _xor_fold(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Fold each value to ``n_bits`` bits by XORing its slices of that width."""
    return reduce(
        np.bitwise_xor, (values >> np.uint64(n) for n in range(0, 64, n_bits))
    ) & np.uint64((1 << n_bits) - 1)
