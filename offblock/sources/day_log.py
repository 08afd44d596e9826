"""Append-only log of streamed rows, partitioned by day so that a batch or query accesses only the days it needs.

    <log>/<day>/v00000003/parts/<batch>/     one batch's rows for that day
    <log>/<day>/v00000003/folded/            the parts compacted into a few files, once there are enough

Compaction n also merges the earlier compactions numbered above n & (n - 1), which is n with its
lowest set bit cleared. A day with n compactions is therefore read from at most log2(n) + 1 of them,
and no row is rewritten more often than that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from offblock.plans.concurrent import map_concurrently
from offblock.plans.settings import preferring
from offblock.plans.small_tables import literal_table
from offblock.sources.storage import Location, Versions

PARTS_PER_FOLD = 16

# Each day writes a file regardless of row count. At AQE's 1 MB minimum, one task would write a backlog's days serially.
_DAYS_SIDE_BY_SIDE = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


@dataclass(frozen=True)
class DayPartitionedLog:
    """A log at ``location``, partitioned by the non-null numeric ``day`` expression. Files are sorted by ``order``."""

    location: Location
    schema: StructType
    day: Column
    order: Sequence[str]

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append a batch exactly once. A retry with the same ``batch_name`` commits any remaining partitions."""
        batch_dir = self.location / "_arrived" / batch_name
        if not batch_dir.exists():
            by_day = rows.select(*self.schema.names, self.day.alias("day")).hint(
                "rebalance", "day"
            )
            with preferring(
                rows.sparkSession, _DAYS_SIDE_BY_SIDE
            ), batch_dir.staged() as staging:
                by_day.sortWithinPartitions("day", *self.order).write.partitionBy(
                    "day"
                ).parquet(staging.path)

        def commit_partition(partition: str) -> None:
            self._file(
                batch_dir / partition,
                Versions(self.location / partition.removeprefix("day=")),
                batch_name,
            )

        map_concurrently(self.location.spark, commit_partition, batch_dir.children())

    def days(self) -> list[int]:
        """Return all days that have rows, in ascending order."""
        return sorted(map(int, self.location.children()))

    def days_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct days in ``rows``. Only one row per calendar day is collected to the driver."""
        return [day for (day,) in rows.select(self.day).distinct().collect()]

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the given days without listing or opening any other partition."""
        paths_per_day = map_concurrently(self.location.spark, self._folders, set(days))
        return self._read([path for paths in paths_per_day for path in paths])

    def _file(self, part: Location, versions: Versions, batch_name: str) -> None:
        version = _active_version(versions)
        if len(part_paths := _list_part_paths(versions[version])) >= PARTS_PER_FOLD:
            versions_to_merge = [
                v
                for v in _compactions_up_to(version - 1)
                if v > version & (version - 1)
            ]
            rows = self._read(
                [
                    *part_paths,
                    *(f"{versions[v].path}/folded" for v in versions_to_merge),
                ]
            )
            (versions[version] / "folded").write_parquet(
                rows.hint("rebalance").sortWithinPartitions(*self.order)
            )
            version += 1
        parts_dir = versions[version] / "parts"
        parts_dir.make_folder()
        part.move_to(parts_dir / batch_name)

    def _folders(self, day: int) -> list[str]:
        versions = Versions(self.location / str(day))
        version = _active_version(versions)
        return [
            *_list_part_paths(versions[version]),
            *(f"{versions[v].path}/folded" for v in _compactions_up_to(version - 1)),
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else literal_table(spark, [], self.schema)
        )


def _active_version(versions: Versions) -> int:
    """Return the version number that new parts are written to."""
    latest = max(versions.numbers(), default=0)
    return (
        latest if latest and not (versions[latest] / "folded").exists() else latest + 1
    )


def _list_part_paths(version_dir: Location) -> list[str]:
    return [
        f"{version_dir.path}/parts/{name}"
        for name in (version_dir / "parts").children()
    ]


def _compactions_up_to(version: int) -> Iterator[int]:
    """Yield the compacted versions that together cover versions 1 through ``version``."""
    while version:
        yield version
        version &= version - 1
