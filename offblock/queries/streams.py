"""Streaming jobs, each run from the earliest message until all available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offblock.ml.model import ModelStore
from offblock.ml.training import tune
from offblock.operators.messages import decode_messages
from offblock.plans.checkpoints import scratch_folder
from offblock.queries import sql_fragments as sql
from offblock.schemas import FLIGHT_WITH_HISTORY, SCORED, only
from offblock.sources.catalog import table, table_path
from offblock.sources.keyed_table import read_scored
from offblock.sources.topics import read_topics
from offblock.streaming import (
    confusion,
    ingest,
    monitors,
    outcomes,
    relays,
    scorers,
    serving,
)
from offblock.streaming.runner import CATCH_UP, DeadLetters


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flight topic with the saved model and publish the scored flights to a second topic."""
    flight_topic = table_path(data_dir, "flight_messages")
    work_dir = scratch_folder(spark)
    scorer = _train_and_load_scorer(spark, data_dir)
    scored_topic = f"{work_dir}/scored"
    serving.start_scoring(
        spark, scorer, flight_topic, scored_topic, work_dir, CATCH_UP
    ).awaitTermination()
    return decode_messages(read_topics(spark, scored_topic), SCORED).select(
        *SCORED.names
    )


def stream_store_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of scored flights into a copy of the existing keyed table."""
    topic = table_path(data_dir, "scored_messages")
    seed_path = table_path(data_dir, "scored_flights")
    work_dir = scratch_folder(spark)
    serving.store(spark, topic, f"{work_dir}/table", work_dir, CATCH_UP, seed_path)
    return read_scored(spark, f"{work_dir}/table")


STREAM_STORE_SCORED_SQL = f"""
    WITH newest AS (SELECT {sql.SCORED_COLUMNS} FROM {sql.KEYED_SCORED_MESSAGES} QUALIFY {sql.IS_LATEST})
    FROM newest UNION ALL FROM scored_flights ANTI JOIN newest USING (flight_id)"""


def stream_score_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full serving pipeline with the supplied tree: score, republish, upsert and report."""
    flight_topic = table_path(data_dir, "flight_messages")
    work_dir = scratch_folder(spark)
    scorer = scorers.supplied_tree(spark, table_path(data_dir, "tree_nodes"))
    serving.serve(
        spark,
        scorer,
        flight_topic,
        f"{work_dir}/scored",
        f"{work_dir}/table",
        work_dir,
        CATCH_UP,
    )
    return read_scored(spark, f"{work_dir}/table")


STREAM_SCORE_AND_STORE_SQL = f"""
    {sql.tree_traversal_cte(f"{sql.FLIGHT_MESSAGES} WHERE flight_id != ''")}
    SELECT {sql.SCORED_COLUMNS}
    FROM (SELECT *, {sql.label_of("depdelay")} AS label, node_class AS pred_dtree FROM stops)
    QUALIFY {sql.IS_LATEST}"""


def stream_serve_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full serving pipeline with a newly trained model and return the resulting keyed table."""
    flight_topic = table_path(data_dir, "flight_messages")
    work_dir = scratch_folder(spark)
    serving.serve(
        spark,
        _train_and_load_scorer(spark, data_dir),
        flight_topic,
        f"{work_dir}/scored",
        f"{work_dir}/table",
        work_dir,
        CATCH_UP,
    )
    return read_scored(spark, f"{work_dir}/table")


def stream_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight prediction reports separately for each two-second batch of the scored topic."""
    topic = table_path(data_dir, "scored_messages")
    work_dir = scratch_folder(spark)
    monitors.start_reporting(spark, topic, work_dir, CATCH_UP).awaitTermination()
    return monitors.read_all_reports(spark, work_dir)


STREAM_BATCH_REPORTS_SQL = f"""
    WITH batched AS (SELECT *, {sql.BATCH_START} FROM {sql.SCORED_MESSAGES})
    {sql.prediction_reports("batched", by="batch_start")}"""


def look_up_batch_reports(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 8, 1),
    until: datetime = datetime(2024, 8, 8),
) -> DataFrame:
    """Store the reports for every batch, then query them for the latest batch and for a UTC time range."""
    topic = table_path(data_dir, "scored_messages")
    work_dir = scratch_folder(spark)
    monitors.start_reporting(spark, topic, work_dir, CATCH_UP).awaitTermination()
    latest = monitors.read_latest_reports(spark, work_dir)
    in_range = monitors.read_reports(spark, work_dir, since, until)
    return latest.selectExpr("'latest' AS request", "*").union(
        in_range.selectExpr("'range'", "*")
    )


LOOK_UP_BATCH_REPORTS_SQL = f"""
    WITH kept AS ({STREAM_BATCH_REPORTS_SQL})
    SELECT 'latest' AS request, * FROM kept WHERE batch_start = (SELECT max(batch_start) FROM kept)
    UNION ALL SELECT 'range', * FROM kept WHERE batch_start >= '2024-08-01' AND batch_start < '2024-08-08'"""


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to both topics at once and count the messages in each non-empty two-second batch."""
    topics = ",".join(
        table_path(data_dir, name) for name in ("flight_messages", "scored_messages")
    )
    work_dir = scratch_folder(spark)
    monitors.start_counting(spark, topics, work_dir, CATCH_UP).awaitTermination()
    return monitors.read_counts(spark, work_dir)


STREAM_BATCH_COUNTS_SQL = f"""
    SELECT topic, {sql.BATCH_START}, count(*) AS n_messages
    FROM (SELECT 'flight_messages' AS topic, sent_at FROM flight_messages
          UNION ALL SELECT 'scored_messages', sent_at FROM scored_messages)
    GROUP BY ALL"""


def stream_clean_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CSV exports as they arrive and upsert by flight key, so corrections replace earlier records."""
    exports_path = table_path(data_dir, "ontime_lines")
    work_dir = scratch_folder(spark)
    ingest.start_ingesting(
        spark, exports_path, f"{work_dir}/table", work_dir, CATCH_UP
    ).awaitTermination()
    return ingest.flight_table(spark, f"{work_dir}/table").read()


STREAM_CLEAN_NEW_FILES_SQL = f"""
    SELECT {sql.FLIGHT_COLUMNS} FROM {sql.CSV_RECORDS} WHERE {sql.PASSES_CLEANING}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY flight_id)"""


def stream_screen_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route flight messages that cannot be scored or stored to the dead-letter queue, with a reason for each."""
    flight_topic = table_path(data_dir, "flight_messages")
    train_path = table_path(data_dir, "train_flights")
    work_dir = scratch_folder(spark)
    relays.start_validating(
        spark, flight_topic, train_path, f"{work_dir}/accepted", work_dir, CATCH_UP
    ).awaitTermination()
    return DeadLetters(spark, work_dir).read().select("msg_id", "reason", "payload")


STREAM_SCREEN_MESSAGES_SQL = f"""
    WITH judged AS (
        SELECT msg_id, payload,
               CASE WHEN NOT readable THEN 'unreadable'
                    WHEN coalesce(flight_id, '') = '' THEN 'no_key'
                    WHEN NOT ({sql.HAS_FEATURES}) THEN 'missing_feature'
                    WHEN (carrier IN (SELECT carrier FROM train_flights)
                          AND origin IN (SELECT origin FROM train_flights)
                          AND dest IN (SELECT dest FROM train_flights)
                          AND dofw IN (SELECT dofw FROM train_flights)) IS NOT TRUE THEN 'unseen_category'
                    WHEN depdelay < 0 THEN 'negative_delay' END AS reason
        FROM {sql.FLIGHT_MESSAGES})
    FROM judged WHERE reason IS NOT NULL"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flight topic so that each distinct message is scored once."""
    flight_topic = table_path(data_dir, "flight_messages")
    work_dir = scratch_folder(spark)
    relays.start_deduplicating(
        spark, flight_topic, f"{work_dir}/distinct", work_dir, CATCH_UP
    ).awaitTermination()
    return read_topics(spark, f"{work_dir}/distinct").select("payload", "msg_id")


def stream_add_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live flight with historical delay statistics for its carrier and route from the archive."""
    flight_topic = table_path(data_dir, "flight_messages")
    archive_path = table_path(data_dir, "ontime_records")
    work_dir = scratch_folder(spark)
    relays.start_enriching_with_history(
        spark, flight_topic, archive_path, f"{work_dir}/enriched", work_dir, CATCH_UP
    ).awaitTermination()
    schema = only(
        FLIGHT_WITH_HISTORY, "flight_id", "n_history", "delay_rate", "avgdelay"
    )
    return decode_messages(read_topics(spark, f"{work_dir}/enriched"), schema).select(
        "msg_id", *schema.names
    )


STREAM_ADD_ROUTE_HISTORY_SQL = f"""
    WITH history AS (
        SELECT carrier, origin, dest, count(*) AS n, avg((dep_delay_new >= 40)::INT) AS delay_rate,
               avg(dep_delay_new) AS avgdelay
        FROM ontime_records WHERE {sql.known("dep_delay_new")} GROUP BY ALL)
    SELECT msg_id, flight_id, coalesce(n, 0) AS n_history, delay_rate, avgdelay
    FROM {sql.FLIGHT_MESSAGES} LEFT JOIN history USING (carrier, origin, dest) WHERE readable"""


def stream_running_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running confusion matrix per carrier, counting only the latest message for each flight."""
    topic = table_path(data_dir, "scored_messages")
    work_dir = scratch_folder(spark)
    confusion.start_confusion(spark, topic, work_dir, CATCH_UP).awaitTermination()
    return confusion.read_confusion(spark, work_dir)


STREAM_RUNNING_CONFUSION_SQL = f"""
    SELECT carrier, count(*) AS n_flights,
           count(*) FILTER (pred_dtree = 1 AND label = 1) AS caught,
           count(*) FILTER (pred_dtree = 0 AND label = 1) AS missed,
           count(*) FILTER (pred_dtree = 1 AND label = 0) AS false_alarms,
           count(*) FILTER (pred_dtree = 0 AND label = 0) AS cleared,
           n_flights - caught - missed - false_alarms - cleared AS pending,
           (caught + cleared) / nullif(n_flights - pending, 0) AS accuracy
    FROM (FROM {sql.KEYED_SCORED_MESSAGES} QUALIFY {sql.IS_LATEST}) GROUP BY carrier"""


def stream_origin_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported delays per origin airport over one-hour windows that slide every 15 minutes."""
    flight_topic = table_path(data_dir, "flight_messages")
    work_dir = scratch_folder(spark)
    monitors.start_origin_windows(
        spark, flight_topic, work_dir, CATCH_UP
    ).awaitTermination()
    return monitors.read_origin_windows(spark, work_dir)


STREAM_ORIGIN_DELAY_WINDOWS_SQL = f"""
    SELECT origin, time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(back) AS window_start,
           count(*) AS n_messages, count(*) FILTER (depdelay >= 40) AS n_delayed, avg(depdelay) AS avgdelay
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.FLIGHT_MESSAGES})
    WHERE origin IS NOT NULL AND {sql.known("depdelay")} GROUP BY ALL"""


def stream_delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect delay episodes by sessionizing the delayed-departure messages of each origin airport."""
    flight_topic = table_path(data_dir, "flight_messages")
    work_dir = scratch_folder(spark)
    monitors.start_episodes(spark, flight_topic, work_dir, CATCH_UP).awaitTermination()
    return monitors.read_episodes(spark, work_dir)


STREAM_DELAY_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY origin ORDER BY sent_at, msg_id) AS pause
        FROM {sql.FLIGHT_MESSAGES} WHERE origin IS NOT NULL AND isfinite(depdelay) AND depdelay >= 40),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
                      OVER (PARTITION BY origin ORDER BY sent_at, msg_id) AS episode
        FROM marked)
    SELECT origin, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_messages,
           max(depdelay) AS max_delay
    FROM numbered GROUP BY origin, episode"""


def stream_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pre-departure predictions to the outcomes that follow within a day."""
    topic = table_path(data_dir, "scored_messages")
    work_dir = scratch_folder(spark)
    outcomes.start_matching(spark, topic, work_dir, CATCH_UP).awaitTermination()
    return outcomes.read_pairs(spark, work_dir)


STREAM_MATCH_OUTCOMES_SQL = f"""
    WITH messages AS {sql.KEYED_SCORED_MESSAGES}
    SELECT forecast.msg_id AS forecast_id, outcome.msg_id AS outcome_id, flight_id, forecast.pred_dtree,
           outcome.label, (epoch_us(outcome.sent_at) - epoch_us(forecast.sent_at)) / 1e6 AS lead_seconds
    FROM messages forecast JOIN messages outcome USING (flight_id)
    WHERE forecast.label IS NULL AND forecast.pred_dtree IS NOT NULL AND outcome.label IS NOT NULL
      AND lead_seconds BETWEEN 0 AND 86400"""


def _train_and_load_scorer(
    spark: SparkSession, data_dir: str
) -> scorers.ScorerProvider:
    """Tune and save the delay model, then return a scorer provider for the saved model."""
    model_path = scratch_folder(spark)
    ModelStore(spark, model_path).save(
        tune(table(spark, data_dir, "train_flights")).model
    )
    return scorers.saved_model(spark, model_path)
