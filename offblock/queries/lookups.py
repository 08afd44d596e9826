"""Lookups in the keyed table. Parameter defaults are example values."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import lookups
from offblock.sources.catalog import table


def preview_stored_flights(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` flights in the keyed table, ordered by key."""
    return lookups.first_by_key(table(spark, data_dir, "scored_flights"), n)


PREVIEW_STORED_FLIGHTS_SQL = "FROM scored_flights ORDER BY flight_id LIMIT 5"


def flights_from_origin(
    spark: SparkSession, data_dir: str, origin: str = "ATL"
) -> DataFrame:
    """List all stored flights departing from ``origin``, with their predictions."""
    return lookups.departures(table(spark, data_dir, "scored_flights"), origin)


FLIGHTS_FROM_ORIGIN_SQL = "SELECT flight_id, origin, dest, pred_dtree FROM scored_flights WHERE origin = 'ATL'"


def late_at_airport(
    spark: SparkSession, data_dir: str, airport: str = "ATL"
) -> DataFrame:
    """Find flights to or from ``airport`` with a predicted delay, matching on the flight key."""
    return lookups.late_by_airport(table(spark, data_dir, "scored_flights"), airport)


LATE_AT_AIRPORT_SQL = """
    SELECT flight_id, pred_dtree FROM scored_flights WHERE pred_dtree = 1 AND contains(flight_id, 'ATL')"""


def late_on_route(
    spark: SparkSession, data_dir: str, origin: str = "SFO", dest: str = "DEN"
) -> DataFrame:
    """Find flights from ``origin`` to ``dest`` with a predicted delay, matching on the flight key."""
    return lookups.late_by_route(table(spark, data_dir, "scored_flights"), origin, dest)


LATE_ON_ROUTE_SQL = """
    SELECT flight_id, pred_dtree, dofw, crsdephour FROM scored_flights
    WHERE pred_dtree = 1 AND regexp_matches(flight_id, '(?s)SFO.DEN')"""


def late_for_carrier(
    spark: SparkSession, data_dir: str, carrier: str = "AA"
) -> DataFrame:
    """Find a carrier's flights with a predicted delay, matching on the flight key prefix."""
    return lookups.late_by_carrier(table(spark, data_dir, "scored_flights"), carrier)


LATE_FOR_CARRIER_SQL = """
    SELECT flight_id, pred_dtree, dofw, crsdephour FROM scored_flights
    WHERE pred_dtree = 1 AND starts_with(flight_id, 'AA')"""


def late_from_origin(
    spark: SparkSession, data_dir: str, origin: str = "ATL"
) -> DataFrame:
    """Find departures from ``origin`` with a predicted delay."""
    return lookups.late_departures(table(spark, data_dir, "scored_flights"), origin)


LATE_FROM_ORIGIN_SQL = "SELECT flight_id, pred_dtree FROM scored_flights WHERE pred_dtree = 1 AND origin = 'ATL'"


def late_by_prefix_and_weekday(
    spark: SparkSession, data_dir: str, prefix: str = "A", weekday: int = 6
) -> DataFrame:
    """Find flights on ``weekday`` with a predicted delay and an origin code starting with ``prefix``."""
    return lookups.late_by_weekday(
        table(spark, data_dir, "scored_flights"), prefix, weekday
    )


LATE_BY_PREFIX_AND_WEEKDAY_SQL = """
    SELECT flight_id, pred_dtree, dofw, crsdephour FROM scored_flights
    WHERE pred_dtree = 1 AND dofw = 6 AND starts_with(origin, 'A')"""


def distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct origin airports in the keyed table."""
    return lookups.origins(table(spark, data_dir, "scored_flights"))


DISTINCT_ORIGINS_SQL = "SELECT DISTINCT origin FROM scored_flights"
