"""A merge-on-read Parquet table with one current row per key.

Upserts are append-only, so their cost scales with the batch size rather than the table size. Every
row has revision columns, and reads keep the highest revision per key. The merge is commutative and
idempotent: arrival order, batch sizes and replays do not affect the result.

    <table>/v00000001/rows/               base data, one row per key
    <table>/v00000001/changes/<name>/     deltas from later upserts, each with one row per key

Compaction writes a new version without affecting active readers. Use a single writer at a time:
there is no lock, though a rewrite that detects a concurrent write aborts to avoid losing upserts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.plans.grouping import latest_per_key
from offblock.schemas import MESSAGE_ORDER, SCORED
from offblock.sources.storage import Location, Versions

# Number of pending upserts that triggers automatic compaction.
MAX_PENDING_UPSERTS = 64

# The base data is rewritten only once the deltas reach this fraction of its size in bytes.
REWRITE_SHARE = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at ``location``. A plain Parquet table at that location is read-only.

    Files are sorted by key so that key filters can skip row groups and pages.
    """

    location: Location
    schema: StructType
    key: Sequence[str]
    revision: StructType

    def create(self, seed: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or from ``seed``, which must have unique keys."""
        if not self._versions.numbers():
            with self.rewriting() as write:
                write(seed)

    @contextmanager
    def rewriting(self) -> Iterator[Callable[[DataFrame | None], None]]:
        """Yield a function to call once with the table's new contents, which must have unique keys.

        The new version is committed when the block exits. On failure, the table is unchanged.
        """
        initial_history = self._history()
        if not initial_history and not self.location.is_empty():
            raise ValueError(
                f"{self.location.path} holds other data; name a new folder for the keyed table"
            )
        with self._versions.following().staged() as version:
            base_dir = version / "rows"

            def write(rows: DataFrame | None) -> None:
                if rows is None:
                    base_dir.make_folder()
                else:
                    self._arranged(rows).write.parquet(base_dir.path)

            yield write
            if self._history() != initial_history:
                raise RuntimeError(
                    f"another job changed {self.location.path} meanwhile; stop it and try again"
                )

    def upsert(
        self, rows: DataFrame, batch_name: str, distinct_keys: bool = False
    ) -> None:
        """Insert or replace whole rows, unless the stored ones are newer. Replays must reuse ``batch_name``.

        The batch is deduplicated by key unless ``distinct_keys`` indicates that its keys are already unique.
        """
        changes_dir = self._versions.current() / "changes"
        (changes_dir / batch_name).write_parquet_once(
            self._arranged(rows if distinct_keys else self._newest(rows))
        )
        if len(changes_dir.children()) >= MAX_PENDING_UPSERTS:
            self.settle()

    def settle(self) -> None:
        """Speed up reads by compacting the table, or by merging only the deltas if the base data is much larger."""
        base_dir, delta_dirs = self._current_parts()
        if not delta_dirs or (len(delta_dirs) == 1 and base_dir.is_empty()):
            return
        if (
            sum(delta.size_bytes() for delta in delta_dirs)
            >= REWRITE_SHARE * base_dir.size_bytes()
        ):
            self.compact()
        elif len(delta_dirs) > 1:
            with self._versions.following().staged() as version:
                self._arranged(self._changes(delta_dirs)).write.parquet(
                    (version / "changes" / "folded").path
                )

    def compact(self) -> None:
        """Merge all deltas into the base data, so that a read is a plain Parquet scan."""
        with self.rewriting() as write:
            write(self.read_with_revision())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.read_with_revision().select(*self.schema.names)

    def read_with_revision(self) -> DataFrame:
        """Return the current rows with their revision columns, which are null for seed rows."""
        base_dir, delta_dirs = self._current_parts()
        if not delta_dirs:
            return base_dir.read_parquet(self._stored)
        delta_df = self._changes(delta_dirs)
        if base_dir.is_empty():
            return delta_df
        # Anti-join each side against only the other's keys and revisions, so filters push down to its scan.
        # The base row wins ties, so that a replay cannot undo a correction such as a backfilled label.
        base_df = base_dir.read_batches(self._stored)
        is_seed = F.expr(
            " AND ".join(f"{name} IS NULL" for name in self.revision.names)
        )
        unchanged_df = self._unbeaten(
            base_df, delta_df, lambda new, old: is_seed | (new > old)
        )
        return unchanged_df.unionByName(
            self._unbeaten(
                delta_df, base_df.where(~is_seed), lambda old, new: old >= new
            )
        )

    def superseded(self) -> list[str]:
        """Return the version paths that new readers no longer need, for cleanup by a retention job."""
        version_numbers = self._versions.numbers()
        active_base_path = self._settled(version_numbers).path
        older_versions = (self._versions[number] for number in version_numbers[:-1])
        return [
            version.path
            for version in older_versions
            if (version / "rows").path != active_base_path
        ]

    @property
    def _versions(self) -> Versions:
        return Versions(self.location)

    @property
    def _stored(self) -> StructType:
        return StructType([*self.schema, *self.revision])

    def _settled(self, version_numbers: Sequence[int]) -> Location:
        """Return the latest ``rows`` directory among these versions, or the table root for a plain table."""
        newest_first = (
            self._versions[number] / "rows" for number in reversed(version_numbers)
        )
        return next(
            (base_dir for base_dir in newest_first if base_dir.exists()), self.location
        )

    def _current_parts(self) -> tuple[Location, list[Location]]:
        """Return the base and delta directories, using a single version listing so that they are consistent."""
        version_numbers = self._versions.numbers()
        if not version_numbers:
            return self.location, []
        changes_dir = self._versions[version_numbers[-1]] / "changes"
        return self._settled(version_numbers), [
            changes_dir / name for name in changes_dir.children()
        ]

    def _history(self) -> set[int | str]:
        """Return the version numbers and pending upsert names, used to detect concurrent writes."""
        numbers = self._versions.numbers()
        return (
            {*numbers, *(self._versions[numbers[-1]] / "changes").children()}
            if numbers
            else set()
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        revision_cols = [name for name in self.revision.names if name in rows.columns]
        return latest_per_key(
            rows.select(*self.schema.names, *revision_cols), self.key, revision_cols
        )

    def _changes(self, delta_dirs: Sequence[Location]) -> DataFrame:
        """Read the deltas and return the latest row for each key."""
        delta_df = self.location.spark.read.schema(self._stored).parquet(
            *(delta.path for delta in delta_dirs)
        )
        return (
            delta_df
            if len(delta_dirs) == 1
            else self._newest(delta_df).select(*self._stored.names)
        )

    def _unbeaten(
        self,
        rows: DataFrame,
        other: DataFrame,
        supersedes: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Drop each row for which ``other`` has the same key and a revision that ``supersedes`` its own."""
        revision = F.struct(*self.revision.names)
        other_keys = [f"_rival_{name}" for name in self.key]
        other = other.select(*self.key, revision).toDF(*other_keys, "_rival")
        # As in ``latest_per_key``, a leading hash key reduces the sort cost of a large join.
        key_conditions = [F.xxhash64(*self.key) == F.xxhash64(*other_keys)]
        key_conditions += [
            F.col(key) == F.col(other_key)
            for key, other_key in zip(self.key, other_keys)
        ]
        return rows.join(
            other, [*key_conditions, supersedes(F.col("_rival"), revision)], "left_anti"
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the storage schema and sort partitions by key. Missing revision columns are null."""
        missing_cols = {
            f.name: F.lit(None).cast(f.dataType)
            for f in self.revision
            if f.name not in rows.columns
        }
        return (
            rows.withColumns(missing_cols)
            .to(self._stored)
            .sortWithinPartitions(*self.key)
        )


def scored_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the scored flights table, which keeps the latest message for each flight."""
    return KeyedTable(Location(spark, path), SCORED, ["flight_id"], MESSAGE_ORDER)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current scored flights from a keyed table or a plain Parquet table."""
    return scored_table(spark, path).read()
