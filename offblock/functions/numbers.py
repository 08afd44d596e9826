"""Numeric predicates that account for Spark's ordering, in which NaN is greater than infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Return true if the value is neither NaN nor infinite, or null for null input."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def is_finite_at_least(col_name: str, min_value: float) -> Column:
    """Return true if the value is finite and at least ``min_value``. Both predicates push down to Parquet scans."""
    return (F.col(col_name) >= min_value) & (F.col(col_name) < math.inf)


def is_at_least(col_name: str, min_value: float) -> Column:
    """Return true if the value is at least ``min_value``, including infinity but excluding NaN."""
    return F.col(col_name).between(min_value, math.inf)


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.when(~F.isnan(col_name), F.col(col_name))
