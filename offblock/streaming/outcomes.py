"""Join pre-departure predictions to their subsequent outcomes.

Without a watermark, a stream-stream join would keep every message in executor state indefinitely,
and would send all pairs for a frequently resent flight to one task. Instead, the job maintains a
Parquet log partitioned by day and joins each batch against only its own and adjacent days.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.messages import decode_keyed_messages
from offblock.plans.checkpoints import cached
from offblock.plans.joins import salted_join
from offblock.schemas import DOUBLE, LONG, TEXT, make_schema
from offblock.sources.day_log import DayPartitionedLog
from offblock.sources.storage import Location
from offblock.sources.topics import subscribe
from offblock.streaming.runner import (
    LIVE,
    MicroBatch,
    TriggerConfig,
    buffered,
    output_location,
    start,
)

# An outcome matches forecasts sent up to this long before it, so on the same or the previous day.
MAX_LEAD = timedelta(hours=24)

_LEAD_MICROS = MAX_LEAD // timedelta(microseconds=1)
_DAY = f"(micros - pmod(micros, {_LEAD_MICROS})) div {_LEAD_MICROS}"

# Store event times as microseconds: Parquet predicate pushdown does not support Spark's default timestamps.
_EVENT_SCHEMA = make_schema(
    msg_id=LONG, micros=LONG, flight_id=TEXT, label=DOUBLE, pred_dtree=DOUBLE
)
_PAIR_SCHEMA = make_schema(
    forecast_id=LONG,
    outcome_id=LONG,
    flight_id=TEXT,
    pred_dtree=DOUBLE,
    label=DOUBLE,
    lead_seconds=DOUBLE,
)


def start_matching(
    spark: SparkSession, topics: str, folder: str, pace: TriggerConfig = LIVE
) -> StreamingQuery:
    """Write each forecast-outcome pair exactly once, in the batch where its second message arrives."""
    event_log = DayPartitionedLog(
        output_location(spark, folder, "log"),
        _EVENT_SCHEMA,
        F.expr(_DAY),
        order=["flight_id"],
    )
    pairs_dir = output_location(spark, folder, "pairs")

    def process_batch(batch: MicroBatch) -> None:
        # Write the pairs first, so that the log never contains this batch during the join.
        if not (pairs_dir / batch.name).exists():
            history_df = event_log.read(
                day + offset
                for day in event_log.days_of(batch.rows)
                for offset in (-1, 0, 1)
            )
            _write_new_pairs(batch.rows, history_df, pairs_dir / batch.name)
        event_log.append(batch.rows, batch.name)

    events_df = (
        decode_keyed_messages(
            subscribe(spark, topics, pace.limit), "label", "pred_dtree"
        )
        .where(F.coalesce("label", "pred_dtree").isNotNull())
        .withColumn("micros", F.unix_micros("sent_at"))
    )
    return start(
        events_df.select(*_EVENT_SCHEMA.names), folder, pace, buffered(process_batch)
    )


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all matched pairs with the forecast's prediction, the outcome's label and the lead time."""
    return (Location(spark, folder) / "pairs").read_batches(_PAIR_SCHEMA)


def _write_new_pairs(
    new_df: DataFrame, history_df: DataFrame, output_dir: Location
) -> None:
    """Write the pairs that include at least one event from ``new_df``."""
    if not history_df.inputFiles():
        output_dir.write_parquet(_join_forecasts_to_outcomes(new_df, new_df))
        return
    with cached(
        history_df.join(new_df.select("flight_id").distinct(), "flight_id", "left_semi")
    ) as prior_df:
        output_dir.write_parquet(
            _join_forecasts_to_outcomes(new_df, new_df.unionByName(prior_df)).union(
                _join_forecasts_to_outcomes(prior_df, new_df)
            )
        )


def _join_forecasts_to_outcomes(
    forecast_events_df: DataFrame, outcome_events_df: DataFrame
) -> DataFrame:
    """Run the range join as an equi-join on flight and day, since outcomes fall on the forecast's day or the next."""
    forecasts_df = forecast_events_df.where("label IS NULL").selectExpr(
        "flight_id",
        f"explode(array({_DAY}, {_DAY} + 1)) AS day",
        "msg_id AS forecast_id",
        "micros AS forecast_at",
        "pred_dtree",
    )
    outcomes_df = outcome_events_df.where("label IS NOT NULL").selectExpr(
        "flight_id",
        f"{_DAY} AS day",
        "msg_id AS outcome_id",
        "micros AS outcome_at",
        "label",
    )
    lead_micros = F.col("outcome_at") - F.col("forecast_at")
    return (
        salted_join(
            forecasts_df, outcomes_df, ["flight_id", "day"], "forecast_id", "outcome_id"
        )
        .where(lead_micros.between(0, _LEAD_MICROS))
        .withColumn("lead_seconds", lead_micros / 1e6)
        .select(*_PAIR_SCHEMA.names)
    )
