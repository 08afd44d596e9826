"""Skew detection: find hot keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A group of up to this many rows is never worth splitting.
GROUP_ROWS = 250_000

# Keys are counted by hash bucket, which bounds the rows shuffled and collected regardless of input size.
BUCKETS = 32_768

# A bucket is hot only if it also exceeds this multiple of the average bucket size.
_TIMES_AVERAGE = 2


@dataclass(frozen=True)
class HotKeyBuckets:
    """Row counts of the hot hash buckets. Falsy if there are none.

    Other keys that share a bucket with a hot key are also treated as hot; results are still exact.
    """

    bucket: Column
    sizes: Mapping[int, int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        limit: int | None = None,
        at_most: float = math.inf,
    ) -> HotKeyBuckets:
        """Find the hot buckets for ``keys`` in one pass over ``rows``.

        The scan is skipped if ``at_most``, an upper bound on the total row count, is within
        ``limit``, which defaults to ``GROUP_ROWS``.
        """
        bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
        limit = limit or GROUP_ROWS
        if at_most <= limit:
            return cls(bucket, {})
        sizes = dict(
            rows.groupBy(bucket).count().where(F.col("count") > limit).collect()
        )
        avg_size = sum(sizes.values()) / BUCKETS
        return cls(
            bucket,
            {
                bucket_id: size
                for bucket_id, size in sizes.items()
                if size > _TIMES_AVERAGE * avg_size
            },
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split any DataFrame with the same key columns into its non-skewed and skewed rows."""
        is_hot = self.bucket.isin(*self.sizes) if self else F.lit(False)
        return rows.where(~is_hot), rows.where(is_hot)


def filter_duplicate_candidates(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key, possibly with a few false positives.

    When nearly every key is unique, one sort by hash is much cheaper than an aggregation that gains
    nothing from map-side combining. Hot keys skip the sort and are left for the caller to aggregate.
    """
    non_skewed, skewed = HotKeyBuckets.of(rows, [key]).separate(rows)
    # The window's own shuffle would include the hash as a column, and hashes do not compress.
    partitioned = non_skewed.repartition(
        num_shuffle_tasks(rows.sparkSession), F.xxhash64(key)
    )
    with_counts = partitioned.withColumn(
        "_alike", F.count("*").over(Window.partitionBy(F.xxhash64(key)))
    )
    return with_counts.where("_alike > 1").drop("_alike").union(skewed)


def num_shuffle_tasks(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to spread a hot key across."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
