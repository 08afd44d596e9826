"""Lookup queries on scored flights. *Late* always refers to the prediction, not the observed delay."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMMARY_COLUMNS = ("flight_id", "pred_dtree")
_SCHEDULE_COLUMNS = (*_SUMMARY_COLUMNS, "dofw", "crsdephour")


def first_by_key(scored: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` flights ordered by ``flight_id``."""
    return scored.orderBy("flight_id").limit(n)


def origins(scored: DataFrame) -> DataFrame:
    """Return the distinct origin airports."""
    return scored.select("origin").distinct()


def departures(scored: DataFrame, origin: str) -> DataFrame:
    """Return all flights departing from ``origin``, with their predictions."""
    return scored.where(F.col("origin") == origin).select(
        "flight_id", "origin", "dest", "pred_dtree"
    )


def late_departures(scored: DataFrame, origin: str) -> DataFrame:
    """Return late flights departing from ``origin``."""
    return _filter_predicted_delayed(scored, F.col("origin") == origin).select(
        *_SUMMARY_COLUMNS
    )


def late_by_airport(scored: DataFrame, airport: str) -> DataFrame:
    """Return late flights whose key contains ``airport``, matching both arrivals and departures."""
    return _filter_predicted_delayed(
        scored, F.col("flight_id").contains(airport)
    ).select(*_SUMMARY_COLUMNS)


def late_by_route(scored: DataFrame, start: str, end: str) -> DataFrame:
    """Return late flights whose key contains airport ``start``, any single separator, then airport ``end``."""
    key = F.col("flight_id")
    on_route = key.like(f"%{_escape_like(start)}_{_escape_like(end)}%")
    # The cheaper substring checks short-circuit the LIKE match for most keys.
    return _filter_predicted_delayed(
        scored, key.contains(start) & key.contains(end) & on_route
    ).select(*_SCHEDULE_COLUMNS)


def late_by_carrier(scored: DataFrame, carrier: str) -> DataFrame:
    """Return late flights whose key starts with ``carrier``."""
    return _filter_predicted_delayed(
        scored, F.col("flight_id").startswith(carrier)
    ).select(*_SCHEDULE_COLUMNS)


def late_by_weekday(scored: DataFrame, origin_prefix: str, weekday: int) -> DataFrame:
    """Return late flights on ``weekday`` (Monday is 1) from origins that start with ``origin_prefix``."""
    condition = F.col("origin").startswith(origin_prefix) & (F.col("dofw") == weekday)
    return _filter_predicted_delayed(scored, condition).select(*_SCHEDULE_COLUMNS)


def _filter_predicted_delayed(scored: DataFrame, condition: Column) -> DataFrame:
    return scored.where((F.col("pred_dtree") == 1.0) & condition)


def _escape_like(text: str) -> str:
    """Escape SQL LIKE wildcards and backslashes in ``text``."""
    return re.sub(r"([\\%_])", r"\\\1", text)
