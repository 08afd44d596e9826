"""Exploratory reports on the observed delays of keyed flights, for use before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.defaults import DELAY_MINUTES
from offblock.functions.flights import delay_label
from offblock.functions.numbers import is_at_least, is_finite
from offblock.plans.grouping import sum_by_grouping_sets

# Report segments and their grouping columns.
SEGMENTS = {
    "carrier": ("carrier",),
    "origin": ("origin",),
    "dest": ("dest",),
    "route": ("origin", "dest"),
    "weekday": ("dofw",),
    "hour": ("crsdephour",),
}
SEGMENT_COLUMNS = ("carrier", "origin", "dest", "dofw", "crsdephour")

THRESHOLDS = (15, 30, 40, 60, 120)


def average_by_weekday(flights: DataFrame) -> DataFrame:
    """Return the mean departure delay per weekday in descending order, ignoring non-finite delays."""
    delay = F.when(is_finite("depdelay"), F.col("depdelay"))
    return (
        flights.groupBy("dofw")
        .agg(F.avg(delay).alias("avgdelay"), F.count(delay).alias("n"))
        .orderBy(F.desc("avgdelay"), "dofw")
    )


def rank_origins(flights: DataFrame, minutes: float = DELAY_MINUTES) -> DataFrame:
    """Rank origins by descending count of departures *more* than ``minutes`` late. Ties share a rank."""
    delayed = flights.where((F.col("depdelay") > minutes) & ~F.isnan("depdelay"))
    origin_counts = delayed.groupBy("origin").agg(F.count("*").alias("n"))
    # The unpartitioned window runs over distinct counts only: fewer than sqrt(2N) rows for N flights.
    rank_window = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    n_preceding = F.coalesce(F.sum(F.count("*")).over(rank_window), F.lit(0))
    ranks = origin_counts.groupBy("n").agg((n_preceding + 1).cast("int").alias("place"))
    return (
        origin_counts.join(ranks, "n")
        .select("origin", "n", "place")
        .orderBy("place", "origin")
    )


def delay_reports(flights: DataFrame) -> DataFrame:
    """Build seven sorted reports: class counts overall and per origin, and delayed counts for other segments."""
    grouping_sets = {"class": ("delayed",)} | {
        name: (*cols, "delayed") for name, cols in SEGMENTS.items()
    }
    counts = sum_by_grouping_sets(
        flights.withColumn("delayed", delay_label()),
        grouping_sets,
        {"n_rows": F.count("*")},
    )
    report = F.col("report")
    delayed = F.col("delayed")
    n = F.when((report == "class") | delayed.isNotNull(), F.col("n_rows")).otherwise(0)
    group_cols = ["report", *SEGMENT_COLUMNS, "delayed"]
    return (
        counts.where(report.isin("class", "origin") | (delayed == 1))
        .select(*group_cols, n.alias("n"))
        .sort(group_cols)
    )


def threshold_sweep(
    flights: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute the class counts at each delay threshold and the on-time sampling fraction that balances them."""

    def count_classes(minutes: int):
        return F.struct(
            F.lit(minutes).alias("threshold"),
            F.count_if(F.col("depdelay") >= minutes).alias("n_delayed"),
            F.count_if(F.col("depdelay") < minutes).alias("n_ontime"),
        )

    counts = flights.where(is_at_least("depdelay", 0)).agg(
        F.array(*map(count_classes, thresholds)).alias("splits")
    )
    delayed = F.col("n_delayed")
    on_time = F.col("n_ontime")
    return counts.select(F.inline("splits")).withColumns(
        {
            "delayed_share": F.try_divide(delayed, delayed + on_time),
            "even_fraction": F.try_divide(F.least(delayed, on_time), on_time),
        }
    )
