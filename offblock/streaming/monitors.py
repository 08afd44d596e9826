"""Streaming jobs that maintain topic metrics, each with a function to read the results at any time.

Windows use event time (``sent_at``) rather than processing time, so the metrics do not depend on
how messages are batched, and a late message updates the window it belongs to.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offblock.defaults import BATCH_INTERVAL
from offblock.functions.flights import is_delayed, is_known_delay
from offblock.operators.messages import decode_messages
from offblock.operators.prediction_reports import (
    REPORT_GROUP_COLUMNS,
    prediction_counts,
)
from offblock.schemas import (
    DOUBLE,
    FLIGHT,
    LONG,
    SCORED,
    TEXT,
    TIMESTAMP,
    only,
    make_schema,
    extend_schema,
)
from offblock.sources.day_log import DayPartitionedLog
from offblock.sources.keyed_table import KeyedTable
from offblock.sources.storage import Location
from offblock.sources.topics import subscribe
from offblock.streaming.runner import (
    LIVE,
    MicroBatch,
    TriggerConfig,
    output_location,
    start,
)

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"

# Session gap: consecutive messages at most this far apart belong to the same episode.
EPISODE_GAP = "60 minutes"


@dataclass(frozen=True)
class _AggregateTable:
    """A table of streaming aggregation results, into which each batch upserts its updated groups.

    The aggregation state has one row per group and window, so it grows with time, not message volume.
    """

    key: StructType
    values: StructType

    def keep(
        self, aggregated_df: DataFrame, folder: str, pace: TriggerConfig
    ) -> StreamingQuery:
        table = self._table(aggregated_df.sparkSession, folder)
        table.create()

        def upsert_batch(batch: MicroBatch) -> None:
            table.upsert(
                batch.rows.withColumn("batch", F.lit(batch.number)),
                batch.name,
                distinct_keys=True,
            )

        return start(
            aggregated_df.select(*table.schema.names),
            folder,
            pace,
            upsert_batch,
            output_mode="update",
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self._table(spark, folder).read()

    def _table(self, spark: SparkSession, folder: str) -> KeyedTable:
        schema = StructType([*self.key, *self.values])
        return KeyedTable(
            Location(spark, folder) / "figures",
            schema,
            self.key.names,
            make_schema(batch=LONG),
        )


_MESSAGE_COUNTS = _AggregateTable(
    make_schema(topic=TEXT, batch_start=TIMESTAMP), make_schema(n_messages=LONG)
)
_ORIGIN_WINDOWS = _AggregateTable(
    make_schema(origin=TEXT, window_start=TIMESTAMP),
    make_schema(n_messages=LONG, n_delayed=LONG, avgdelay=DOUBLE),
)
_EPISODE_SLOTS = _AggregateTable(
    make_schema(origin=TEXT, slot=TIMESTAMP),
    make_schema(
        first_at=TIMESTAMP, last_at=TIMESTAMP, n_messages=LONG, max_delay=DOUBLE
    ),
)

# Store start times as microseconds: Parquet predicate pushdown does not support Spark's default timestamps.
_REPORT_COUNTS = extend_schema(
    only(SCORED, *REPORT_GROUP_COLUMNS[1:]),
    start_micros=LONG,
    report=TEXT,
    countp=LONG,
    countl=LONG,
)
_REPORT_ORDER = ("batch_start", *REPORT_GROUP_COLUMNS)
_EPOCH = datetime.fromtimestamp(0, timezone.utc)
_DAY_MICROS = timedelta(days=1) // timedelta(microseconds=1)


def start_counting(
    spark: SparkSession, topics: str, folder: str, pace: TriggerConfig = LIVE
) -> StreamingQuery:
    """Count messages per topic and two-second window, without reading the payloads."""
    windows = subscribe(spark, topics, pace.limit).groupBy(
        "topic", F.window("sent_at", BATCH_INTERVAL)
    )
    counts_df = windows.agg(
        _window_start("batch_start"), F.count("*").alias("n_messages")
    )
    return _MESSAGE_COUNTS.keep(counts_df, folder, pace)


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current message count for each topic and non-empty window."""
    return _MESSAGE_COUNTS.read(spark, folder)


def start_reporting(
    spark: SparkSession, topics: str, folder: str, pace: TriggerConfig = LIVE
) -> StreamingQuery:
    """Compute the prediction reports independently for each two-second window of scored messages.

    There are too many groups to keep in streaming state. Counts are additive, so each micro-batch
    writes partial counts, which are summed per window on read.
    """
    report_log = _open_report_log(output_location(spark, folder, "reports"))
    scored_df = decode_messages(subscribe(spark, topics, pace.limit), SCORED)
    batch_start = F.unix_micros(F.window("sent_at", BATCH_INTERVAL)["start"]).alias(
        "start_micros"
    )

    def write_partial_counts(batch: MicroBatch) -> None:
        report_log.append(
            prediction_counts(batch.rows, by=["start_micros"]), batch.name
        )

    report_cols = [name for name in REPORT_GROUP_COLUMNS if name in SCORED.names]
    return start(
        scored_df.select(batch_start, *report_cols), folder, pace, write_partial_counts
    )


def read_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports for all windows, unsorted. A malformed message counts as an all-null record."""
    report_log = _open_report_log(Location(spark, folder) / "reports")
    return _sum_report_counts(report_log.read(report_log.days()))


def read_reports(
    spark: SparkSession,
    folder: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return sorted reports for the windows starting in ``[since, until)``, which is unbounded by default.

    Day partitions outside the range are pruned. Naive datetimes are treated as UTC.
    """
    report_log = _open_report_log(Location(spark, folder) / "reports")
    lower = _to_epoch_micros(since or datetime.min)
    upper = _to_epoch_micros(until or datetime.max) - 1
    days = [
        day
        for day in report_log.days()
        if lower // _DAY_MICROS <= day <= upper // _DAY_MICROS
    ]
    return _sum_report_counts(
        report_log.read(days).where(F.col("start_micros").between(lower, upper))
    ).sort(*_REPORT_ORDER)


def read_latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return sorted reports for the latest event-time window, regardless of arrival order."""
    report_log = _open_report_log(Location(spark, folder) / "reports")
    # The latest day partition can be briefly empty while a running stream writes its first rows.
    for day in reversed(report_log.days()):
        partial_counts_df = report_log.read([day])
        if (
            latest_start := partial_counts_df.agg(F.max("start_micros")).first()[0]
        ) is not None:
            return _sum_report_counts(
                partial_counts_df.where(F.col("start_micros") == latest_start)
            ).sort(*_REPORT_ORDER)
    return _sum_report_counts(report_log.read([]))


def _open_report_log(location: Location) -> DayPartitionedLog:
    day = F.expr(
        f"(start_micros - pmod(start_micros, {_DAY_MICROS})) div {_DAY_MICROS}"
    )
    return DayPartitionedLog(location, _REPORT_COUNTS, day, order=["start_micros"])


def _sum_report_counts(partial_counts_df: DataFrame) -> DataFrame:
    groups = partial_counts_df.groupBy(
        F.timestamp_micros("start_micros").alias("batch_start"), *REPORT_GROUP_COLUMNS
    )
    return groups.agg(F.sum("countp").alias("countp"), F.sum("countl").alias("countl"))


def _to_epoch_micros(timestamp: datetime) -> int:
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - _EPOCH
    ) // timedelta(microseconds=1)


def start_origin_windows(
    spark: SparkSession, topics: str, folder: str, pace: TriggerConfig = LIVE
) -> StreamingQuery:
    """Aggregate reported departure delays per origin over sliding windows."""
    windows = _read_known_delays(spark, topics, pace).groupBy(
        "origin", F.window("sent_at", WINDOW_LENGTH, WINDOW_SLIDE)
    )
    metrics_df = windows.agg(
        _window_start("window_start"),
        F.count("*").alias("n_messages"),
        F.count_if(is_delayed("depdelay")).alias("n_delayed"),
        F.avg("depdelay").alias("avgdelay"),
    )
    return _ORIGIN_WINDOWS.keep(metrics_df, folder, pace)


def read_origin_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message count, delayed count and mean delay per origin and window, including open windows."""
    return _ORIGIN_WINDOWS.read(spark, folder)


def start_episodes(
    spark: SparkSession, topics: str, folder: str, pace: TriggerConfig = LIVE
) -> StreamingQuery:
    """Track episodes (sessions) of delayed departures at each origin.

    A session window needs a watermark and would sort all of a hub's messages in one task. Instead, messages
    are pre-aggregated into tumbling windows (slots) as long as the gap, so a slot never spans two episodes.
    """
    delayed_df = _read_known_delays(spark, topics, pace).where(is_delayed("depdelay"))
    slots_df = delayed_df.groupBy("origin", F.window("sent_at", EPISODE_GAP)).agg(
        _window_start("slot"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        F.count("*").alias("n_messages"),
        F.max("depdelay").alias("max_delay"),
    )
    return _EPISODE_SLOTS.keep(slots_df, folder, pace)


def read_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize slots into episodes, splitting on gaps longer than ``EPISODE_GAP``. Includes open episodes."""
    origin_window = Window.partitionBy("origin").orderBy("slot")
    exceeds_gap = F.col("first_at") > F.lag("last_at").over(origin_window) + F.expr(
        f"INTERVAL {EPISODE_GAP}"
    )
    return (
        _EPISODE_SLOTS.read(spark, folder)
        .withColumn("after_gap", exceeds_gap)
        .withColumn("episode", F.count_if("after_gap").over(origin_window))
        .groupBy("origin", "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_messages").alias("n_messages"),
            F.max("max_delay").alias("max_delay"),
        )
        .drop("episode")
    )


def _read_known_delays(
    spark: SparkSession, topics: str, pace: TriggerConfig
) -> DataFrame:
    flights_df = decode_messages(
        subscribe(spark, topics, pace.limit), only(FLIGHT, "origin", "depdelay")
    )
    return flights_df.where(F.col("origin").isNotNull() & is_known_delay("depdelay"))


def _window_start(name: str) -> Column:
    return F.col("window.start").alias(name)
