"""Helpers for comparing query results with each other and with DuckDB, ignoring row order."""

import io
import math
import re
import sys
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection loaded with the tables in ``data_dir``.

    The tables are copied into memory because Parquet predicate pushdown would miss NaN values.
    """
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.from_arrow(pq.read_table(path)).create(path.stem)
    return connection


def get_reference_sql(query: Callable) -> str | None:
    """Return the ``<QUERY_NAME>_SQL`` constant from the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns, types and rows match the result of running ``sql`` in DuckDB on ``data_dir``."""
    actual = result_df.toArrow()
    expected = duckdb_over(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        _to_tuples(actual), _to_tuples(expected.select(actual.column_names))
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    NaN equals NaN, and floats are compared with a tolerance to allow for rounding in sums.
    """
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert _equal(
            found, wanted
        ), f"{found} != {wanted} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(expected)


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan with expression IDs removed."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return re.sub(r"#\d+L?", "", stdout.getvalue())


def _column_types(table: pa.Table) -> dict[str, str]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return {field.name: normalize_type(field.type) for field in table.schema}


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    rounded_floats = [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]
    return (
        repr(
            [
                None if rounded else value
                for value, rounded in zip(exact_values, rounded_floats)
            ]
        ),
        rounded_floats,
    )


def _equal(found: object, wanted: object) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
