"""Streaming confusion matrix counts per carrier, based on the latest message for each flight.

Spark cannot chain an aggregation after one that updates its results, so the job maintains the
counts incrementally: it looks up the previous state of each flight in the batch, retracts that
contribution and adds the new one. Each batch reads only the day partitions of its own flights.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.choices import first_matching_condition
from offblock.functions.flights import extract_key_date
from offblock.operators.messages import decode_keyed_messages
from offblock.operators.prediction_reports import CONFUSION_OUTCOMES, has_outcome
from offblock.plans.grouping import latest_per_key
from offblock.plans.small_tables import literal_table
from offblock.schemas import LONG, MESSAGE_ORDER, TEXT, make_schema, extend_schema
from offblock.sources.day_log import DayPartitionedLog
from offblock.sources.storage import Location, Versions
from offblock.sources.topics import subscribe
from offblock.streaming.runner import LIVE, MicroBatch, TriggerConfig, buffered, start

_CONFUSION_CELLS = (*CONFUSION_OUTCOMES, "pending")
_COUNTS_SCHEMA = make_schema(carrier=TEXT, **dict.fromkeys(_CONFUSION_CELLS, LONG))
_FLIGHT_STATE_SCHEMA = extend_schema(
    MESSAGE_ORDER, flight_id=TEXT, carrier=TEXT, cell=TEXT
)

# Default day partition for flights whose key contains no date.
_UNDATED = 0


def start_confusion(
    spark: SparkSession, topics: str, folder: str, pace: TriggerConfig = LIVE
) -> StreamingQuery:
    """Start a stream that updates the confusion counts after each batch of scored messages."""
    job_dir = Location(spark, folder)
    snapshots = Versions(job_dir / "counts")
    flight_day = F.coalesce(F.unix_date(extract_key_date()), F.lit(_UNDATED))
    state_log = DayPartitionedLog(
        job_dir / "flights", _FLIGHT_STATE_SCHEMA, flight_day, order=["flight_id"]
    )

    @buffered
    def update_counts(batch: MicroBatch) -> None:
        # Write the counts first: once this batch is in the state log, its deltas cannot be recomputed.
        if not snapshots[batch.number].exists():
            state_df = state_log.read(state_log.days_of(batch.rows))
            previous_df = state_df.join(
                batch.rows.select("flight_id"), "flight_id", "left_semi"
            )
            last_batch_id = next(
                (i for i in reversed(range(batch.number)) if snapshots[i].exists()),
                None,
            )
            combined_df = _read_counts_as_of(snapshots, last_batch_id).unionByName(
                _changes(previous_df, batch.rows)
            )
            totals_df = combined_df.groupBy("carrier").agg(
                *(F.sum(cell).alias(cell) for cell in _CONFUSION_CELLS)
            )
            snapshots[batch.number].write_parquet(
                totals_df.where(F.greatest(*_CONFUSION_CELLS) > 0)
            )
        state_log.append(batch.rows, batch.name)

    def process_batch(batch: MicroBatch) -> None:
        """Deduplicate by flight before updating, so that frequently resent flights do not skew the lookups."""
        update_counts(
            replace(
                batch,
                rows=latest_per_key(batch.rows, ["flight_id"], MESSAGE_ORDER.names),
            )
        )

    cell = first_matching_condition(
        {name: has_outcome(name) for name in CONFUSION_OUTCOMES}
    ).otherwise("pending")
    messages_df = decode_keyed_messages(
        subscribe(spark, topics, pace.limit), "carrier", "label", "pred_dtree"
    )
    return start(
        messages_df.withColumn("cell", cell).select(*_FLIGHT_STATE_SCHEMA.names),
        folder,
        pace,
        process_batch,
    )


def read_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest confusion counts per carrier, with accuracy computed over non-pending flights."""
    n_correct = F.col("caught") + F.col("cleared")
    n_evaluated = n_correct + F.col("missed") + F.col("false_alarms")
    snapshots = Versions(Location(spark, folder) / "counts")
    return _read_counts_as_of(snapshots, max(snapshots.numbers(), default=None)).select(
        "carrier",
        (n_evaluated + F.col("pending")).alias("n_flights"),
        *_CONFUSION_CELLS,
        F.try_divide(n_correct, n_evaluated).alias("accuracy"),
    )


def _read_counts_as_of(snapshots: Versions, batch_id: int | None) -> DataFrame:
    return (
        literal_table(snapshots.root.spark, [], _COUNTS_SCHEMA)
        if batch_id is None
        else snapshots[batch_id].read_batches(_COUNTS_SCHEMA)
    )


def _changes(previous_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return count deltas for each flight in ``batch_df``: +1 for its current cell and -1 for its previous one."""
    flight_state = F.struct(*MESSAGE_ORDER.names, "carrier", "cell")
    combined_df = previous_df.withColumn("known", F.lit(True)).unionByName(
        batch_df.withColumn("known", F.lit(False))
    )
    return (
        combined_df.groupBy("flight_id")
        .agg(
            F.max(flight_state).alias("new"),
            F.max(F.when(F.col("known"), flight_state)).alias("old"),
        )
        .selectExpr(
            "stack(2, new.carrier, new.cell, 1L, old.carrier, old.cell, -1L) AS (carrier, cell, step)"
        )
        .selectExpr(
            "carrier",
            *(f"if(cell = '{cell}', step, 0L) AS {cell}" for cell in _CONFUSION_CELLS),
        )
    )
