"""Baseline predictions from historical delay rates, used to benchmark the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.defaults import ON_TIME_PERCENT
from offblock.functions.flights import delay_label
from offblock.ml.sampling import filter_labelled
from offblock.plans.grouping import sum_by_grouping_sets
from offblock.plans.joins import SizedTable, lookup_join

# Grouping keys for the historical delay rates, from most to least specific.
BACKOFF_LEVELS = {
    "carrier_origin_hour": ("carrier", "origin", "crsdephour"),
    "origin_hour": ("origin", "crsdephour"),
    "hour": ("crsdephour",),
}


def predict_from_rates(
    history: DataFrame,
    flights: DataFrame,
    min_history: int = 20,
    on_time_percent: int = ON_TIME_PERCENT,
) -> DataFrame:
    """Predict each flight from the most specific group with at least ``min_history`` past flights.

    Falls back to the overall rate if no group qualifies. On-time flights are weighted at
    ``on_time_percent`` percent of a delayed one, matching the tree's downsampled training set.
    """
    measures = {"n_history": F.count("*"), "n_delayed": F.count_if(F.col("label") == 1)}
    groups = sum_by_grouping_sets(
        filter_labelled(history), BACKOFF_LEVELS | {"all": ()}, measures
    ).withColumnRenamed("report", "basis")
    rates = SizedTable.of(
        groups.where((F.col("n_history") >= min_history) | (F.col("basis") == "all"))
    )
    group_stats = F.struct("basis", *measures)

    joined = flights
    for level, keys in BACKOFF_LEVELS.items():
        level_stats = rates.rows.where(F.col("basis") == level).select(
            *keys, group_stats.alias(level)
        )
        joined = lookup_join(joined, rates.bounding(level_stats), keys)
    (overall_stats,) = (
        rates.rows.where(F.col("basis") == "all").select(group_stats).first()
    )
    fallback = F.struct(
        *(F.lit(value).alias(name) for name, value in overall_stats.asDict().items())
    )
    resolved = joined.select(
        "flight_id",
        delay_label().alias("label"),
        F.coalesce(*BACKOFF_LEVELS, fallback).alias("past"),
    )

    n_history = F.col("past.n_history")
    n_delayed = F.col("past.n_delayed")
    return resolved.select(
        "flight_id",
        "label",
        "past.basis",
        n_history,
        F.try_divide(n_delayed, n_history).alias("delay_rate"),
        (100 * n_delayed > on_time_percent * (n_history - n_delayed))
        .cast("double")
        .alias("prediction"),
    )
