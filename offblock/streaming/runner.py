"""Utilities for starting streaming queries and processing their micro-batches."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.defaults import BATCH_INTERVAL
from offblock.operators.messages import accepted, get_rejected_messages
from offblock.plans.checkpoints import cached
from offblock.plans.settings import preferring
from offblock.schemas import MESSAGE, TEXT, extend_schema
from offblock.sources.storage import Location
from offblock.sources.topics import BatchLimit

log = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    # The streams accept arbitrarily late messages, so their state never expires. RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Batches are cached only briefly, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval``, or process all available data and stop if it is None."""

    interval: str | None
    limit: BatchLimit = BatchLimit()


LIVE = TriggerConfig(BATCH_INTERVAL)
CATCH_UP = TriggerConfig(None)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose ``name`` is stable across replays and unique across streams."""

    rows: DataFrame
    number: int
    name: str


BatchHandler = Callable[[MicroBatch], None]


def start(
    stream_df: DataFrame,
    folder: str,
    trigger_config: TriggerConfig,
    handle: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handle`` on each micro-batch.

    ``handle`` must read the batch only once or be wrapped in ``buffered``. Spark replays the last
    batch after a failure, so writes must be keyed by the batch name to be idempotent.
    """
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        handle(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id:010d}"))

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    # A streaming query copies the session config at startup.
    with _START_LOCK, preferring(stream_df.sparkSession, _STREAM_SETTINGS):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def buffered(handle: Callable[..., None], *aggregates: Column) -> BatchHandler:
    """Wrap ``handle`` to cache each batch for repeated reads, log its row count, and skip it if empty.

    ``aggregates`` are computed in the same pass as the count and passed to ``handle`` as extra arguments.
    """

    def handle_cached(batch: MicroBatch) -> None:
        with cached(batch.rows):
            n_rows, *agg_values = batch.rows.agg(F.count("*"), *aggregates).first()
            if n_rows:
                log.info("batch %s has %d messages", batch.name, n_rows)
                handle(batch, *agg_values)

    return handle_cached


def run_streams(
    query_factories: Iterable[Callable[[], StreamingQuery]],
    periodic_task: Callable[[], None],
    interval_seconds: int,
) -> None:
    """Run streaming queries until one terminates or fails, calling ``periodic_task`` every ``interval_seconds``."""
    with ExitStack() as cleanup:
        queries = []
        for start_query in query_factories:
            queries.append(start_query())
            cleanup.callback(queries[-1].stop)
        next_run_time = time.monotonic() + interval_seconds
        while not any(query.awaitTermination(1) for query in queries):
            if time.monotonic() >= next_run_time:
                periodic_task()
                next_run_time = time.monotonic() + interval_seconds


def output_location(spark: SparkSession, folder: str, name: str) -> Location:
    """Create and return the output directory ``<folder>/<name>``, which holds one subdirectory per batch."""
    location = Location(spark, folder) / name
    location.make_folder()
    return location


class DeadLetters:
    """Dead-letter store for a job's rejected messages, kept unmodified with their rejection ``reason``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._location = Location(spark, folder) / "dead_letters"

    def diverting(self, write_valid: Callable[[DataFrame, str], None]) -> BatchHandler:
        """Return a handler that stores a validated batch's rejected rows and passes the rest to ``write_valid``."""
        self._location.make_folder()

        def route_batch(batch: MicroBatch, n_rejected: int) -> None:
            write_valid(accepted(batch.rows), batch.name)
            if n_rejected:
                (self._location / batch.name).write_parquet_once(
                    get_rejected_messages(batch.rows)
                )

        return buffered(route_batch, F.count("reason"))

    def read(self) -> DataFrame:
        return self._location.read_batches(extend_schema(MESSAGE, reason=TEXT))
