"""File readers and writers for text lines and typed records.

Wherever text files are expected, an equivalent Parquet table is also accepted: a table of lines for
raw text, or a table of typed columns for records. An input is a file, a glob or a directory, which
is read recursively.
"""

import logging

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.schemas import FLIGHT, JSON_NAMES, LINE, ONTIME, make_schema
from offblock.sources.csv_records import csv_records
from offblock.sources.formats import PARQUET, open_input
from offblock.sources.json_records import decode_json, json_schema
from offblock.sources.storage import Location

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``file_name`` and a unique ``line_id`` that increases monotonically within a file."""
    location, file_format = open_input(spark, path)
    return (
        location.read_parquet(LINE)
        if file_format == PARQUET
        else _read_lines_recursive(location)
    )


def read_ontime(spark: SparkSession, path: str) -> DataFrame:
    """Read typed on-time records from CSV exports or an archive table, without dropping any."""
    location, file_format = open_input(spark, path)
    if file_format == PARQUET:
        return location.read_parquet(ONTIME)
    return csv_records(_read_lines_recursive(location)).select(*ONTIME.names)


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read records with a fixed schema from a Parquet table or JSON lines.

    Malformed lines are counted in a first pass and skipped with a warning. Raises ``ValueError`` if
    every line is malformed.
    """
    location, file_format = open_input(spark, path)
    if file_format == PARQUET:
        return location.read_parquet(schema)
    lines = _read_text_recursive(location).where(F.trim("value") != "")
    n_lines, n_readable = (
        decode_json(lines, "value", make_schema())
        .agg(F.count("*"), F.count_if("readable"))
        .first()
    )
    if n_lines and not n_readable:
        raise ValueError(f"none of the {n_lines} lines of {path} is a JSON object")
    if n_readable < n_lines:
        log.warning(
            "skipping %d unreadable lines of the %d in %s",
            n_lines - n_readable,
            n_lines,
            path,
        )
    return decode_json(lines, "value", schema).where("readable").select(*schema.names)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed flights with the schema used for training and scoring."""
    return read_records(spark, path, FLIGHT)


def write_json_lines(records: DataFrame, path: str, schema: StructType) -> None:
    """Write one JSON object per line to a new directory. Fails if the directory already exists."""
    with Location(records.sparkSession, path).staged() as staging:
        json_writer(records.select(*schema.names)).save(staging.path)


def json_writer(records: DataFrame) -> DataFrameWriter:
    """Return a JSON lines writer that uses the columns' JSON field names and omits nulls."""
    return (
        records.withColumnsRenamed(JSON_NAMES)
        .write.format("json")
        .option("ignoreNullFields", True)
    )


def read_written_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines written by a job. They need no validation, so Spark's faster built-in reader is used."""
    return spark.read.schema(json_schema(schema)).json(str(path)).toDF(*schema.names)


def write_lines_with_rejects(
    rows: DataFrame, line: Column, is_valid: Column, path: str, rejects_path: str
) -> None:
    """Write valid lines to ``path`` and the rest to ``rejects_path`` in one pass. Both must be new directories."""
    spark = rows.sparkSession
    with Location(spark, path).staged() as output_staging, Location(
        spark, rejects_path
    ).staged() as partitioned_staging:
        rows.select(line, is_valid.alias("kept")).write.partitionBy("kept").text(
            partitioned_staging.path
        )
        valid_partition = partitioned_staging / "kept=true"
        valid_partition.make_folder()
        valid_partition.move_to(output_staging)


def _read_lines_recursive(location: Location) -> DataFrame:
    return _read_text_recursive(location).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def _read_text_recursive(location: Location) -> DataFrame:
    return location.spark.read.text(location.path, recursiveFileLookup=True)
