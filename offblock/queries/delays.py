"""Reports on observed delays in the training set and the full archive."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import archive_reports, delay_reports, network
from offblock.operators.views import register_flights
from offblock.queries import sql_fragments as sql
from offblock.sources.catalog import table, table_path
from offblock.sources.files import read_flights


def explore_training_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights overall and by origin, destination, route, weekday, hour and carrier."""
    return delay_reports.delay_reports(
        read_flights(spark, table_path(data_dir, "train_flights"))
    )


EXPLORE_TRAINING_DELAYS_SQL = f"""
    WITH classed AS (SELECT *, {sql.label_of("depdelay")} AS delayed FROM train_flights),
    late AS (FROM classed WHERE delayed = 1)
    SELECT 'class' AS report, delayed, count(*) AS n FROM classed GROUP BY ALL
    UNION ALL BY NAME SELECT 'origin' AS report, origin, delayed, count(delayed) AS n FROM classed GROUP BY ALL
    UNION ALL BY NAME SELECT 'dest' AS report, dest, delayed, count(*) AS n FROM late GROUP BY ALL
    UNION ALL BY NAME SELECT 'route' AS report, origin, dest, delayed, count(*) AS n FROM late GROUP BY ALL
    UNION ALL BY NAME SELECT 'weekday' AS report, dofw, delayed, count(*) AS n FROM late GROUP BY ALL
    UNION ALL BY NAME SELECT 'hour' AS report, crsdephour, delayed, count(*) AS n FROM late GROUP BY ALL
    UNION ALL BY NAME SELECT 'carrier' AS report, carrier, delayed, count(*) AS n FROM late GROUP BY ALL"""


def avg_delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure delay per weekday. Also registers the ``flights`` view."""
    return delay_reports.average_by_weekday(
        register_flights(table(spark, data_dir, "train_flights"))
    )


AVG_DELAY_BY_WEEKDAY_SQL = """
    SELECT dofw, avg(depdelay) FILTER (isfinite(depdelay)) AS avgdelay,
           count(*) FILTER (isfinite(depdelay)) AS n
    FROM train_flights GROUP BY dofw"""


def long_delays_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origins by the number of departures delayed by more than 40 minutes."""
    return delay_reports.rank_origins(table(spark, data_dir, "train_flights"))


LONG_DELAYS_BY_ORIGIN_SQL = """
    SELECT origin, count(*) AS n, rank() OVER (ORDER BY count(*) DESC)::INT AS place
    FROM train_flights WHERE depdelay > 40 AND NOT isnan(depdelay) GROUP BY origin"""


def delay_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and the sampling fraction needed to balance it at each delay threshold."""
    return delay_reports.threshold_sweep(table(spark, data_dir, "train_flights"))


DELAY_THRESHOLD_SWEEP_SQL = """
    SELECT threshold, count(*) FILTER (depdelay >= threshold AND NOT isnan(depdelay)) AS n_delayed,
           count(*) FILTER (depdelay >= 0 AND depdelay < threshold) AS n_ontime,
           n_delayed / nullif(n_delayed + n_ontime, 0) AS delayed_share,
           if(n_ontime > 0, least(n_delayed / n_ontime, 1), NULL) AS even_fraction
    FROM (SELECT depdelay, unnest([15, 30, 40, 60, 120]) AS threshold
          FROM (SELECT depdelay FROM train_flights UNION ALL SELECT NULL))
    GROUP BY threshold"""


def delay_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay rate and mean delay by carrier, origin and destination, including a grand total."""
    return archive_reports.delay_rollup(table(spark, data_dir, "ontime_records"))


DELAY_RATE_ROLLUP_SQL = f"""
    SELECT CASE grouping(carrier, origin, dest)
               WHEN 0 THEN 'route' WHEN 1 THEN 'origin' WHEN 3 THEN 'carrier' ELSE 'all' END AS level,
           carrier, origin, dest, count(*) AS n_flights, count(delay) AS n_known,
           count(*) FILTER (delay >= 40) AS n_delayed, avg((delay >= 40)::INT) AS delay_rate,
           avg(delay) AS avgdelay
    FROM (SELECT *, if({sql.known("dep_delay_new")}, dep_delay_new, NULL) AS delay FROM ontime_records)
    GROUP BY ROLLUP (carrier, origin, dest)"""


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's top 20 routes by number of delayed departures."""
    return archive_reports.top_delayed_routes(table(spark, data_dir, "ontime_records"))


WORST_ROUTES_PER_CARRIER_SQL = f"""
    SELECT *, n_delayed / n_flights AS delay_rate,
           n_delayed / sum(n_delayed) OVER (PARTITION BY carrier) AS carrier_share,
           row_number() OVER (PARTITION BY carrier ORDER BY n_delayed DESC, n_flights, origin, dest)::INT
               AS place
    FROM (SELECT carrier, origin, dest, count(*) AS n_flights,
                 count(*) FILTER (dep_delay_new >= 40) AS n_delayed
          FROM ontime_records WHERE carrier || origin || dest IS NOT NULL AND {sql.known("dep_delay_new")}
          GROUP BY ALL HAVING n_delayed > 0)
    QUALIFY place <= 20"""


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily delay rate with its rate over the previous seven days to detect spikes."""
    return archive_reports.daily_trend(table(spark, data_dir, "ontime_records"))


DAILY_DELAY_TREND_SQL = f"""
    WITH daily AS (
        SELECT origin, fl_date, count(*) AS n_flights, count(*) FILTER (dep_delay_new >= 40) AS n_delayed
        FROM ontime_records WHERE origin IS NOT NULL AND fl_date IS NOT NULL AND {sql.known("dep_delay_new")}
        GROUP BY ALL)
    SELECT today.*, today.n_delayed / today.n_flights AS delay_rate,
           coalesce(sum(past.n_flights), 0)::BIGINT AS prior_flights,
           sum(past.n_delayed) / sum(past.n_flights) AS prior_rate
    FROM daily today LEFT JOIN daily past
        ON past.origin = today.origin AND today.fl_date - past.fl_date BETWEEN 1 AND 7
    GROUP BY ALL"""


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delay propagation per airport, from an inbound leg to the next leg of the same flight number."""
    return archive_reports.delay_propagation(table(spark, data_dir, "ontime_records"))


KNOCK_ON_DELAYS_SQL = f"""
    WITH legs AS (
        SELECT carrier, fl_date, fl_num, origin, dest, crs_dep_time,
               max(dep_delay_new) AS outbound, max(arr_delay_new) AS arrival
        FROM ontime_records
        WHERE {sql.ONTIME_KEY} || crs_dep_time IS NOT NULL
          AND {sql.known("dep_delay_new")} AND {sql.known("arr_delay_new")}
        GROUP BY ALL),
    connections AS (
        SELECT origin AS airport, outbound, lag(arrival) OVER through_flight AS inbound FROM legs
        WINDOW through_flight AS (PARTITION BY carrier, fl_date, fl_num ORDER BY crs_dep_time, origin, dest)
        QUALIFY lag(dest) OVER through_flight = origin)
    SELECT airport, inbound >= 40 AS inbound_late, count(*) AS n_connections,
           count(*) FILTER (outbound >= 40) AS n_delayed, avg(inbound) AS avg_inbound,
           avg(outbound) AS avg_outbound
    FROM connections GROUP BY ALL"""


def route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate departure delay quantiles per route, per origin and overall."""
    return archive_reports.delay_quantiles(table(spark, data_dir, "ontime_records"))


def airport_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports using PageRank on the route graph, weighted by delayed traffic."""
    return network.delay_pagerank(table(spark, data_dir, "ontime_records"))


def quickest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths between connected airports by expected flight time, including typical delays."""
    return network.find_shortest_paths(table(spark, data_dir, "ontime_records"))
