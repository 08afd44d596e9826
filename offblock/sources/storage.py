"""Atomic directory writes on Hadoop-compatible storage.

Output is written to a hidden staging directory and renamed when complete. It is never overwritten:
replacements are written as numbered versions. This requires atomic directory renames, as on HDFS,
a POSIX file system or an object store with a hierarchical namespace.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from urllib.parse import unquote

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_VERSION_NAME = re.compile(r"v(\d{8})")
_PARTITION_FOLDERS = re.compile(r"(?:/[^/=]+=[^/]*)+$")
_GLOB = re.compile(r"[*?\[{]")


class Location:
    """A file or directory path, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._handle.getName()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def children(self) -> list[str]:
        """List the entry names in this directory, skipping hidden entries as Spark's readers do."""
        if not self._files.isDirectory(self._handle):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._handle)
        )
        return list(
            filter(
                _is_visible, (path.rpartition("/")[2] for path in self._strings(paths))
            )
        )

    def files_below(self) -> list[str]:
        """Recursively list the paths of all non-hidden files. The location may be a glob."""
        listing_df = self.spark.read.text(self.path, recursiveFileLookup=True)
        return list(map(unquote, self._strings(listing_df._jdf.inputFiles())))

    def first_child(self) -> Location | None:
        """Return an arbitrary non-hidden child, if any, without listing the whole directory."""
        if self._files.isDirectory(self._handle):
            entries = self._files.listStatusIterator(self._handle)
            while entries.hasNext():
                if _is_visible(name := entries.next().getPath().getName()):
                    return self / name
        return None

    def is_empty(self) -> bool:
        """Return True unless this is a file or a directory with non-hidden entries."""
        return not self.is_file() and self.first_child() is None

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        with closing(self._files.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, n_bytes: int) -> bytes:
        with closing(self._files.open(self._handle)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def write_text(self, text: str) -> None:
        """Write a small text file, such as model metadata. The file must not already exist."""
        with closing(self._files.create(self._handle, False)) as stream:
            stream.write(text.encode())

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read all Parquet files under this path or glob, discovering ``column=value`` partitions.

        Raises ``ValueError`` for a mix of partitioned and unpartitioned data, where Spark would skip some files.
        """

        def has_partition_column(directory: str) -> bool:
            return any(f"/{name}=" in directory.lower() for name in schema.names)

        data_dirs = (
            set()
            if self.is_file()
            else {path.rpartition("/")[0] for path in self.files_below()}
        )
        if not any(map(has_partition_column, data_dirs)):
            return self.read_batches(schema)
        base_path, *other_base_paths = {
            _PARTITION_FOLDERS.sub("", directory) for directory in data_dirs
        }
        if (
            other_base_paths
            or base_path in data_dirs
            or has_partition_column(base_path)
        ):
            raise ValueError(
                f"{self.path} mixes partition folders with other files or folders"
            )
        reader = self.spark.read.schema(schema)
        if _PARTITION_FOLDERS.search(self.path) or _GLOB.search(self.path):
            reader = reader.option("basePath", base_path)
        return reader.parquet(self.path).select(*schema.names)

    def read_batches(self, schema: StructType) -> DataFrame:
        """Read Parquet files recursively, for example from a stream's per-batch subdirectories."""
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def watcher(self, max_files_per_trigger: int) -> DataStreamReader:
        """Return a stream reader for files arriving in this directory or its subdirectories.

        ``maxFileAge`` is raised because Spark would silently skip files with a modification time over a week old.
        """
        return self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_trigger,
            maxFileAge="36500d",
        )

    def write_parquet(self, df: DataFrame) -> None:
        """Atomically write ``df`` to a new Parquet directory."""
        with self.staged() as staging:
            df.write.parquet(staging.path)

    def write_parquet_once(self, df: DataFrame) -> None:
        """Write a Parquet directory unless it already exists, making replays idempotent."""
        if self.exists():
            # A stateful stream commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            self.write_parquet(df)

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden sibling path for staging, and rename it to this location if the block succeeds.

        Raises ``FileExistsError`` if this location already exists. The staging path is deleted on failure.
        """
        self._require_free()
        parent = Location(
            self.spark, self._files.makeQualified(self._handle).getParent().toString()
        )
        staging = parent / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging
            staging.move_to(self)
        except Exception:
            self._files.delete(staging._handle, True)
            raise

    def move_to(self, target: Location) -> None:
        """Rename this directory to ``target``, which must not already exist."""
        target._require_free()
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @cached_property
    def _handle(self) -> JavaObject:
        """The Hadoop ``Path``, created lazily since JVM calls are slow and most locations only build child paths."""
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def _strings(self, array: JavaArray) -> list[str]:
        """Convert a Java array to strings, joining it in the JVM to avoid several Py4J calls per element."""
        return list(
            filter(
                None,
                self._java("scala.Predef")
                .genericWrapArray(array)
                .mkString("\0")
                .split("\0"),
            )
        )

    def _require_free(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")


class Versions:
    """Numbered version directories under one root. The highest number is the current version.

    Older versions are kept for readers that still use them. Retention is left to the data owner.
    """

    def __init__(self, root: Location):
        self.root = root

    def __getitem__(self, number: int) -> Location:
        return self.root / f"v{number:08d}"

    def numbers(self) -> list[int]:
        matches = map(_VERSION_NAME.fullmatch, self.root.children())
        return sorted(int(match[1]) for match in matches if match)

    def current_number(self) -> int:
        numbers = self.numbers()
        if not numbers:
            raise FileNotFoundError(f"nothing has been saved under {self.root.path}")
        return numbers[-1]

    def current(self) -> Location:
        return self[self.current_number()]

    def following(self) -> Location:
        """Return the location of the next version."""
        return self[max(self.numbers(), default=0) + 1]


def _is_visible(name: str) -> bool:
    return bool(name) and not name.startswith(("_", "."))
