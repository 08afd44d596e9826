"""A copy of the scored flights, partitioned and sorted for efficient lookups by origin.

The partition column is a hash bucket of the origin. Partitioning by the raw code would turn empty
strings into nulls, merge codes on case-insensitive storage, and create a directory for every
invalid value. Within a bucket, rows are sorted by origin for Parquet min/max data skipping.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.schemas import INT, SCORED, extend_schema
from offblock.sources.storage import Location

# Part of the storage format: readers must use the same bucket count as the writer.
_BUCKETS = 64


def write_by_origin(scored_df: DataFrame, path: str) -> None:
    """Write the copy to a new directory. Range partitioning includes ``flight_id`` to avoid skew from hubs."""
    sort_cols = ["origin_bucket", "origin", "flight_id"]
    bucketed_df = scored_df.withColumn("origin_bucket", _bucket(F.col("origin")))
    sorted_df = bucketed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    with Location(scored_df.sparkSession, path).staged() as staging:
        sorted_df.write.partitionBy("origin_bucket").parquet(staging.path)


def is_clustered_by_origin(spark: SparkSession, path: str) -> bool:
    """Return whether the data at ``path`` is partitioned by origin bucket."""
    child = Location(spark, path).first_child()
    return child is not None and child.name.startswith("origin_bucket=")


def read_by_origin(
    spark: SparkSession, path: str, origin: str | None = None
) -> DataFrame:
    """Read the flights departing from ``origin``, or all flights if no origin is given."""
    scored_df = spark.read.schema(extend_schema(SCORED, origin_bucket=INT)).parquet(
        str(path)
    )
    if origin is not None:
        scored_df = scored_df.where(
            (F.col("origin_bucket") == _bucket(F.lit(origin)))
            & (F.col("origin") == origin)
        )
    return scored_df.drop("origin_bucket")


def _bucket(origin: Column) -> Column:
    return F.pmod(F.hash(origin), F.lit(_BUCKETS))
