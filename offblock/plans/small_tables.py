"""Helpers for small DataFrames built from driver-side data, such as feature names or tree nodes."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from ``rows``. Uses Arrow because a plain list would start Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fill_missing_groups(
    summary: DataFrame, group_column: str, group_keys: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each key in ``group_keys`` that is missing from ``summary``.

    ``summary`` must be grouped by ``group_column`` and contain only those keys, which bounds the broadcast size.
    """
    expected_groups = literal_table(
        summary.sparkSession, zip(group_keys), f"{group_column} string"
    )
    return expected_groups.join(F.broadcast(summary), group_column, "left")
