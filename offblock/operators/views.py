"""Temporary views for ad hoc SQL queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.flights import delay_label, extract_key_date


def register_flights(flights: DataFrame, cache: bool = False) -> DataFrame:
    """Register keyed flights as the ``flights`` view, with their label in the ``delayed`` column."""
    return _register_view(
        flights.withColumn("delayed", delay_label()), "flights", cache
    )


def register_predictions(scored: DataFrame, cache: bool = False) -> DataFrame:
    """Register scored flights as the ``predictions`` view."""
    return _register_view(scored, "predictions", cache)


def _register_view(df: DataFrame, name: str, cache: bool) -> DataFrame:
    """Register a temporary view, adding the key's date as ``fl_date`` and the key under its JSON name ``_id``.

    The cache is populated on first use, spills to disk, and is recomputed if an executor is lost.
    """
    spark = df.sparkSession
    df.withColumns(
        {"fl_date": extract_key_date(), "_id": F.col("flight_id")}
    ).createOrReplaceTempView(name)
    if cache:
        spark.catalog.cacheTable(name)
    return spark.table(name)
