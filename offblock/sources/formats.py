"""Input format detection, so that Parquet is never read as text or vice versa."""

import re

from pyspark.sql import SparkSession

from offblock.sources.storage import Location

PARQUET, TEXT = "parquet", "text"

_FORMAT_PREFIX_PATTERN = re.compile(rf"({PARQUET}|{TEXT})::(.+)", re.DOTALL)
_TEXT_SUFFIXES = (
    ".csv",
    ".json",
    ".jsonl",
    ".txt",
    ".gz",
    ".bz2",
    ".deflate",
    ".lz4",
    ".zst",
    ".json.snappy",
)
_SNIFFED_BYTES = 1024


def open_input(spark: SparkSession, input_path: str) -> tuple[Location, str]:
    """Resolve a file, directory or glob to its location and format.

    ``parquet::PATH`` and ``text::PATH`` set the format explicitly. Otherwise it is detected from each
    file's extension, falling back to magic bytes. Mixed or unsupported formats raise ``ValueError``.
    """
    if prefix_match := _FORMAT_PREFIX_PATTERN.fullmatch(str(input_path)):
        return Location(spark, prefix_match[2]), prefix_match[1]
    location = Location(spark, input_path)
    paths = [location.path] if location.is_file() else location.files_below()
    path_by_format = {
        file_format: path
        for path in paths
        if (file_format := _detect_format(spark, path))
    }
    if len(path_by_format) > 1:
        raise ValueError(
            f"{input_path} holds both Parquet ({path_by_format[PARQUET]}) and text ({path_by_format[TEXT]})"
        )
    return location, next(
        iter(path_by_format), PARQUET if location.path.endswith(".parquet") else TEXT
    )


def _detect_format(spark: SparkSession, path: str) -> str | None:
    """Return a file's format, or None for an empty file with no known extension, which could be either format."""
    if path.lower().endswith(".parquet"):
        return PARQUET
    if path.lower().endswith(_TEXT_SUFFIXES):
        return TEXT
    header = Location(spark, path).read_start(_SNIFFED_BYTES)
    if header.startswith(b"PAR1"):
        return PARQUET
    if b"\0" in header or header.startswith((b"ORC", b"Obj\x01")):
        raise ValueError(
            f"{path} is neither Parquet nor text; to read it as text all the same, write {TEXT}::PATH"
        )
    return TEXT if header else None
