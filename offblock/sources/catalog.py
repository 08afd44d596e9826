"""Catalog of the standard tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from offblock import schemas
from offblock.sources.keyed_table import read_scored
from offblock.sources.storage import Location
from offblock.sources.topics import open_topic

TABLES = {
    "ontime_lines": schemas.LINE,
    "ontime_records": schemas.ONTIME,
    "clean_lines": schemas.LINE,
    "train_flights": schemas.FLIGHT,
    "test_flights": schemas.FLIGHT,
    "flight_messages": schemas.MESSAGE,
    "scored_messages": schemas.MESSAGE,
    "scored_flights": schemas.SCORED,
    "tree_nodes": schemas.TREE_NODE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its fixed schema, from plain Parquet, a keyed table or a topic."""
    path = table_path(data_dir, name)
    schema = TABLES[name]
    if schema is schemas.SCORED:
        return read_scored(spark, path)
    if schema is schemas.MESSAGE:
        return open_topic(spark, path).read()
    return Location(spark, path).read_parquet(schema)
