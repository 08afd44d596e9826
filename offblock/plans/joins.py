"""Skew-aware joins that check table size before broadcasting and never send a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from offblock.plans.checkpoints import materialize
from offblock.plans.crowds import HotKeyBuckets, num_shuffle_tasks

# Maximum size of a broadcast table.
BROADCAST_BYTES = 32 * 1024 * 1024

# Target rows per key and salt bucket on each side of a many-to-many join.
LANE_ROWS = 2_000

_BYTES_PER_CELL = 16


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with upper bounds on its row count and in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> SizedTable:
        """Materialize a table and measure its size in the same pass."""
        non_numeric_cols = [
            field.name
            for field in rows.schema
            if not isinstance(field.dataType, NumericType)
        ]
        length_exprs = (
            f"coalesce(octet_length(string(`{name}`)), 0)" for name in non_numeric_cols
        )
        row_bytes = F.expr(
            " + ".join([str(_BYTES_PER_CELL * len(rows.columns)), *length_exprs])
        )
        stats = Observation()
        materialized = materialize(
            rows.observe(
                stats, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
            )
        )
        return cls(materialized, stats.get["rows"], stats.get["bytes"] or 0)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def join_side(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def bounding(self, rows: DataFrame) -> SizedTable:
        """Reuse these size bounds for a table that cannot be larger, such as a projection of this one."""
        return replace(self, rows=rows)


def lookup_join(facts: DataFrame, lookup: SizedTable, keys: Sequence[str]) -> DataFrame:
    """Left join to a lookup table with one row per key.

    A small lookup is broadcast. A large one is shuffled, except for the few rows that match hot
    keys: those are broadcast, so that the skewed fact rows need no shuffle.
    """
    keys = list(keys)
    if lookup.is_small or not (hot_buckets := HotKeyBuckets.of(facts, keys)):
        return facts.join(lookup.join_side(), keys, "left")
    non_skewed, skewed = hot_buckets.separate(facts)
    _, hot_key_lookup = hot_buckets.separate(lookup.rows)
    return non_skewed.join(lookup.join_side(), keys, "left").unionByName(
        skewed.join(SizedTable.of(hot_key_lookup).join_side(), keys, "left")
    )


def prefilter_by_join_key(
    rows: DataFrame, other: DataFrame, coarse_key: Column
) -> DataFrame:
    """Prefilter ``rows`` before a shuffle with a semi join to ``other`` on the hash of ``coarse_key``.

    If ``other`` has too many distinct coarse keys to broadcast, all rows are returned.
    """
    key_hash = F.xxhash64(coarse_key)
    hashes = SizedTable.of(other.select(key_hash.alias("_wanted")).distinct())
    return (
        rows.join(hashes.join_side(), key_hash == F.col("_wanted"), "left_semi")
        if hashes.is_small
        else rows
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides to spread them across tasks.

    Each side of a hot key is hashed into salt buckets by its ID column and replicated across the
    other side's buckets, so every pair matches exactly once. Other keys have one bucket and are not
    replicated. Keys are counted individually, since a key's output grows quadratically with its own
    row count regardless of the other keys.
    """
    spark, keys = left.sparkSession, list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    salt_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_is_left") / LANE_ROWS).alias("_left_lanes"),
        F.ceil(F.count_if(~F.col("_is_left")) / LANE_ROWS).alias("_right_lanes"),
    )
    hot_keys = salt_counts.where("greatest(_left_lanes, _right_lanes) > 1")
    if hot_keys.isEmpty():
        return left.join(right, keys)
    salt_lookup = SizedTable.of(hot_keys.replace(0, 1, ["_left_lanes", "_right_lanes"]))
    salt_cols = ["_left_lane", "_right_lane"]

    def add_salt(rows: DataFrame, id_col: str, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(rows, salt_lookup, keys)
            .fillna(1, ["_left_lanes", "_right_lanes"])
            .select(
                *rows.columns,
                F.pmod(F.xxhash64(id_col), F.col(f"_{side}_lanes")).alias(
                    f"_{side}_lane"
                ),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"_{other_side}_lanes") - 1)
                ).alias(f"_{other_side}_lane"),
            )
            # A salted key has few input rows but many output rows, so stop Spark from coalescing by input size.
            .repartition(num_shuffle_tasks(spark), *keys, *salt_cols)
        )

    return (
        add_salt(left, left_id, "left", "right")
        .join(add_salt(right, right_id, "right", "left"), [*keys, *salt_cols])
        .drop(*salt_cols)
    )
