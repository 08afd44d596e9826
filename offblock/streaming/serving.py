"""Serving pipeline: score the flight topic, publish the scores, and upsert them by key."""

import logging
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.messages import validate_scored_messages
from offblock.operators.prediction_reports import (
    confusion_metrics,
    prediction_reports,
    pre_aggregate_counts,
)
from offblock.plans.checkpoints import cached
from offblock.sources.keyed_table import read_scored, scored_table
from offblock.sources.storage import Location, Versions
from offblock.sources.topics import create_topic, subscribe
from offblock.streaming.runner import (
    LIVE,
    DeadLetters,
    MicroBatch,
    TriggerConfig,
    run_streams,
    start,
)
from offblock.streaming.scorers import ScorerProvider

log = logging.getLogger(__name__)

REPORT_INTERVAL_SECONDS = 900


def start_scoring(
    spark: SparkSession,
    choose_scorer: ScorerProvider,
    topics: str,
    output_topic: str,
    folder: str,
    pace: TriggerConfig = LIVE,
) -> StreamingQuery:
    """Score and publish valid flight messages, and write the rest as dead letters."""
    publish_valid = DeadLetters(spark, folder).diverting(
        create_topic(spark, output_topic).publish
    )

    def score_batch(batch: MicroBatch) -> None:
        scorer = choose_scorer(Location(spark, f"{folder}/model_choices/{batch.name}"))
        publish_valid(replace(batch, rows=scorer.score(batch.rows)))

    return start(subscribe(spark, topics, pace.limit), folder, pace, score_batch)


def start_storing(
    spark: SparkSession,
    topics: str,
    table: str,
    folder: str,
    pace: TriggerConfig = LIVE,
    seed_table: str | None = None,
) -> StreamingQuery:
    """Upsert scored messages into the keyed table, writing malformed and keyless ones as dead letters.

    If the table does not exist, it is created empty or as a copy of ``seed_table``.
    """
    target_table = scored_table(spark, table)
    target_table.create(read_scored(spark, seed_table) if seed_table else None)
    upsert_valid = DeadLetters(spark, folder).diverting(target_table.upsert)
    return start(
        validate_scored_messages(subscribe(spark, topics, pace.limit)),
        folder,
        pace,
        upsert_valid,
    )


def store(
    spark: SparkSession,
    topics: str,
    table: str,
    folder: str,
    pace: TriggerConfig = LIVE,
    seed_table: str | None = None,
) -> None:
    """Run ``start_storing`` until it terminates, then compact the table once to avoid merge-on-read."""
    start_storing(spark, topics, table, folder, pace, seed_table).awaitTermination()
    scored_table(spark, table).settle()


def serve(
    spark: SparkSession,
    choose_scorer: ScorerProvider,
    topics: str,
    scored_topic: str,
    table: str,
    folder: str,
    pace: TriggerConfig = LIVE,
    report_seconds: int = REPORT_INTERVAL_SECONDS,
) -> None:
    """Run the serving pipeline and write reports on the scored table to ``<folder>/reports``.

    Scoring and storing have separate checkpoints, under ``<folder>/scoring`` and ``<folder>/storing``,
    so each can also run independently. Live mode reports every ``report_seconds`` until a stream
    terminates; catch-up mode reports once.
    """

    def start_scoring_query() -> StreamingQuery:
        return start_scoring(
            spark, choose_scorer, topics, scored_topic, f"{folder}/scoring", pace
        )

    def start_storing_query() -> StreamingQuery:
        return start_storing(spark, scored_topic, table, f"{folder}/storing", pace)

    def write_reports() -> None:
        publish_reports(spark, table, f"{folder}/reports")

    if pace.interval is None:
        start_scoring_query().awaitTermination()
        store(spark, scored_topic, table, f"{folder}/storing", pace)
    else:
        run_streams(
            [start_scoring_query, start_storing_query], write_reports, report_seconds
        )
    write_reports()


def publish_reports(spark: SparkSession, table: str, output_path: str) -> None:
    """Write the table's ``predictions`` reports and ``confusion`` metrics as a new version under ``output_path``."""
    version = Versions(Location(spark, output_path)).following()
    with cached(
        pre_aggregate_counts(read_scored(spark, table))
    ) as counts_df, version.staged() as staging:
        prediction_reports(counts_df).write.parquet((staging / "predictions").path)
        confusion_metrics(counts_df).write.parquet((staging / "confusion").path)
    log.info("reports on %s are in %s", table, version.path)
