"""Delay statistics over the full, uncleaned on-time archive, covering all carriers and airports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import (
    KEY_SEPARATOR,
    ONTIME_KEY,
    flight_key,
    is_delayed,
    is_known_delay,
)
from offblock.plans.checkpoints import materialize
from offblock.plans.grouping import sum_by_grouping_sets
from offblock.plans.joins import prefilter_by_join_key
from offblock.plans.ordered import OrderedGroups
from offblock.plans.small_tables import literal_table

CARRIER_ROUTE = ("carrier", "origin", "dest")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_DELAY_COLUMN = "dep_delay_new"


def delay_rollup(records: DataFrame) -> DataFrame:
    """Compute the delay rate and mean delay overall and by carrier, carrier-origin and carrier-route."""
    grouping_sets = {
        "all": (),
        "carrier": CARRIER_ROUTE[:1],
        "origin": CARRIER_ROUTE[:2],
        "route": CARRIER_ROUTE,
    }
    is_known = is_known_delay(_DELAY_COLUMN)
    measures = {
        "n_flights": F.count("*"),
        "n_known": F.count_if(is_known),
        "n_delayed": F.count_if(is_known & is_delayed(_DELAY_COLUMN)),
        "minutes": F.sum(F.when(is_known, F.col(_DELAY_COLUMN))),
    }
    return sum_by_grouping_sets(records, grouping_sets, measures).select(
        F.col("report").alias("level"),
        *CARRIER_ROUTE,
        "n_flights",
        "n_known",
        "n_delayed",
        F.try_divide("n_delayed", "n_known").alias("delay_rate"),
        F.try_divide("minutes", "n_known").alias("avgdelay"),
    )


def route_history(records: DataFrame) -> DataFrame:
    """Compute the count, delay rate and mean delay of flights with a known delay, by carrier and route."""
    return (
        _filter_known_delays(records, *CARRIER_ROUTE)
        .groupBy(*CARRIER_ROUTE)
        .agg(
            F.count("*").alias("n_history"),
            _delay_rate(),
            F.avg(_DELAY_COLUMN).alias("avgdelay"),
        )
    )


def top_delayed_routes(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each carrier's ``top_n`` routes by delayed departures, with their share of its total delays."""
    routes = materialize(
        _delay_counts(records, *CARRIER_ROUTE).where(F.col("n_delayed") > 0)
    )
    # Spark also applies the rank filter before the shuffle, so no task sorts all of a carrier's routes.
    rank_window = Window.partitionBy("carrier").orderBy(
        F.desc("n_delayed"), "n_flights", "origin", "dest"
    )
    top_routes = routes.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )
    carrier_totals = routes.groupBy("carrier").agg(
        F.sum("n_delayed").alias("carrier_delayed")
    )
    return top_routes.join(carrier_totals, "carrier").select(
        "carrier",
        "place",
        "origin",
        "dest",
        "n_flights",
        "n_delayed",
        "delay_rate",
        (F.col("n_delayed") / F.col("carrier_delayed")).alias("carrier_share"),
    )


def daily_trend(records: DataFrame, days: int = 7) -> DataFrame:
    """Compute each origin's daily delay rate and its rolling rate over the preceding calendar ``days``."""
    # Each window partition has one row per day, regardless of the airport's traffic.
    trailing_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("fl_date"))
        .rangeBetween(-days, -1)
    )
    prior_flights = F.coalesce(F.sum("n_flights").over(trailing_window), F.lit(0))
    prior_rate = F.try_divide(F.sum("n_delayed").over(trailing_window), prior_flights)
    daily_counts = _delay_counts(records, "origin", "fl_date")
    return daily_counts.withColumns(
        {"prior_flights": prior_flights, "prior_rate": prior_rate}
    )


def delay_quantiles(records: DataFrame) -> DataFrame:
    """Compute delay quantiles per route, per origin (null dest) and overall (both null).

    Delays are whole minutes, so a histogram is as small as a quantile sketch, cheaper to build, and
    exact. Each quantile is the smallest delay with at least that fraction of flights at or below it.
    """
    by_route = (
        _filter_known_delays(records, "origin", "dest")
        .groupBy("origin", "dest", _DELAY_COLUMN)
        .count()
    )
    by_level = by_route.selectExpr(
        "stack(3, origin, dest, origin, NULL, NULL, NULL) AS (origin, dest)",
        _DELAY_COLUMN,
        "count",
    )
    # A zero-count row ensures that the overall group exists even for empty input.
    placeholder = literal_table(
        records.sparkSession, [(None, None, None, 0)], by_level.schema
    )
    histogram = materialize(
        by_level.union(placeholder)
        .groupBy(F.struct("origin", "dest").alias("group"), _DELAY_COLUMN)
        .agg(F.sum("count").alias("n"))
    )
    cumulative = (
        OrderedGroups.of(histogram, ["group"], [_DELAY_COLUMN])
        .with_sums(n=F.col("n"))
        .rows
    )
    quantiles = [
        f"min({_DELAY_COLUMN}) FILTER (WHERE n_so_far >= {q} * n_total) AS {name}"
        for name, q in QUANTILES.items()
    ]
    return (
        cumulative.groupBy("group")
        .agg(
            F.sum("n").alias("n"),
            *map(F.expr, quantiles),
            F.max(_DELAY_COLUMN).alias("max_delay"),
        )
        .select("group.*", "n", *QUANTILES, "max_delay")
    )


def delay_propagation(records: DataFrame) -> DataFrame:
    """Summarize next-leg delays of through flights by airport and by whether the inbound leg was delayed."""
    group_cols = ("carrier", "fl_date", "fl_num")
    order_cols = ("crs_dep_time", "origin", "dest")
    valid_records = _filter_known_delays(records, *group_cols, *order_cols).where(
        is_known_delay("arr_delay_new")
    )
    delays = valid_records.selectExpr(
        *group_cols,
        *order_cols,
        f"{_DELAY_COLUMN} AS outbound",
        "arr_delay_new AS arrival",
    )
    # Deduplicate records of the same leg, keeping the maximum of each delay.
    legs = OrderedGroups.of(
        delays,
        group_cols,
        order_cols,
        outbound=F.max("outbound"),
        arrival=F.max("arrival"),
    )
    connections = (
        legs.with_previous("before", "dest", "arrival")
        .rows.where(F.col("before.dest") == F.col("origin"))
        .select(
            F.col("origin").alias("airport"),
            F.col("before.arrival").alias("inbound"),
            "outbound",
        )
    )
    return connections.groupBy(
        "airport", is_delayed("inbound").alias("inbound_late")
    ).agg(
        F.count("*").alias("n_connections"),
        F.count_if(is_delayed("outbound")).alias("n_delayed"),
        F.avg("inbound").alias("avg_inbound"),
        F.avg("outbound").alias("avg_outbound"),
    )


def with_archive_delay(flights: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``depdelay``, the maximum departure delay in ``records`` for each flight key.

    Both sides of the join have one row per key, so it cannot be skewed.
    """
    keyed = records.dropna(subset=list(ONTIME_KEY)).select(
        flight_key(*ONTIME_KEY).alias("flight_id"), _DELAY_COLUMN
    )
    # Without the flight number, key cardinality depends on carriers, routes and dates, not on traffic.
    filtered = prefilter_by_join_key(
        keyed,
        flights,
        F.substring_index("flight_id", KEY_SEPARATOR, len(ONTIME_KEY) - 1),
    )
    return flights.join(
        filtered.groupBy("flight_id").agg(F.max(_DELAY_COLUMN).alias("depdelay")),
        "flight_id",
        "left",
    )


def _filter_known_delays(records: DataFrame, *required_cols: str) -> DataFrame:
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    return records.where(F.expr(not_null_sql) & is_known_delay(_DELAY_COLUMN))


def _delay_counts(records: DataFrame, *group_cols: str) -> DataFrame:
    return (
        _filter_known_delays(records, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(is_delayed(_DELAY_COLUMN)).alias("n_delayed"),
            _delay_rate(),
        )
    )


def _delay_rate() -> Column:
    return (F.count_if(is_delayed(_DELAY_COLUMN)) / F.count("*")).alias("delay_rate")
