"""Keyed table maintenance and batch access to topics."""

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs import tables as jobs
from offblock.operators.lookups import late_departures
from offblock.operators.messages import decode_messages
from offblock.operators.revisions import find_discrepancies, version_history
from offblock.plans.checkpoints import scratch_folder
from offblock.queries import sql_fragments as sql
from offblock.schemas import JSON_NAMES, SCORED
from offblock.sources.catalog import table, table_path
from offblock.sources.origin_layout import read_by_origin
from offblock.sources.topics import read_topics


def publish_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish JSON files to a topic in bulk, one unchanged and unkeyed message per line."""
    topic = scratch_folder(spark)
    jobs.publish_lines(spark, topic, table_path(data_dir, "clean_lines"))
    return read_topics(spark, topic).select("payload")


PUBLISH_FILE_LINES_SQL = "SELECT line_text AS payload FROM clean_lines"


def topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the scored topic from the beginning, returning raw payloads and decoded fields."""
    messages = read_topics(spark, table_path(data_dir, "scored_messages"))
    return decode_messages(messages.select("msg_id", "payload"), SCORED)


TOPIC_SNAPSHOT_SQL = f"SELECT * EXCLUDE (shard, sent_at) FROM {sql.SCORED_MESSAGES}"


def export_scored_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored prediction in the JSON message format used by topics and document clients."""
    return jobs.export_json(
        spark, table_path(data_dir, "scored_flights"), scratch_folder(spark)
    )


_JSON_MEMBERS = ", ".join(
    f"""'"{JSON_NAMES.get(name, name)}":' || to_json({name})""" for name in SCORED.names
)
EXPORT_SCORED_JSON_SQL = rf"""
    SELECT flight_id,
           regexp_replace('{{' || concat_ws(',', {_JSON_MEMBERS}) || '}}', '":(NaN|-?Infinity)', '":"\1"', 'g')
               AS payload
    FROM scored_flights"""


def merge_scored_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a backlog of scored messages into the keyed table in one run and report what changed."""
    work_dir = scratch_folder(spark)
    topic = table_path(data_dir, "scored_messages")
    scored_path = table_path(data_dir, "scored_flights")
    return jobs.merge_backlog(
        spark,
        topic,
        scored_path,
        set_aside=f"{work_dir}/skipped",
        target=f"{work_dir}/table",
    )


MERGE_SCORED_BACKLOG_SQL = f"""
    WITH newest AS (
        SELECT *, count(*) OVER (PARTITION BY flight_id) AS n_messages, row({sql.SCORED_COLUMNS}) AS whole
        FROM {sql.KEYED_SCORED_MESSAGES} QUALIFY {sql.IS_LATEST}),
    kept AS (SELECT *, true AS found, row({sql.SCORED_COLUMNS}) AS whole FROM scored_flights)
    SELECT flight_id,
           CASE WHEN found IS NULL THEN 'inserted'
                WHEN newest.whole IS NOT DISTINCT FROM kept.whole THEN 'unchanged' ELSE 'updated' END AS action,
           n_messages, kept.label AS old_label, newest.label AS new_label,
           kept.pred_dtree AS old_pred, newest.pred_dtree AS new_pred
    FROM newest LEFT JOIN kept USING (flight_id)"""


def cluster_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the keyed table by origin so that a lookup for one airport skips the other airports' data."""
    output_dir = scratch_folder(spark)
    jobs.arrange_by_origin(spark, table_path(data_dir, "scored_flights"), output_dir)
    return read_by_origin(spark, output_dir)


CLUSTER_BY_ORIGIN_SQL = "FROM scored_flights"


def late_from_origin_clustered(
    spark: SparkSession, data_dir: str, origin: str = "ATL"
) -> DataFrame:
    """Cluster the keyed table by origin, then scan only one airport's partition for predicted late departures."""
    output_dir = scratch_folder(spark)
    jobs.arrange_by_origin(spark, table_path(data_dir, "scored_flights"), output_dir)
    return late_departures(read_by_origin(spark, output_dir, origin), origin)


LATE_FROM_ORIGIN_CLUSTERED_SQL = """
    SELECT flight_id, pred_dtree FROM scored_flights WHERE pred_dtree = 1 AND origin = 'ATL'"""


def backfill_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels from the archive for flights that were stored before departure."""
    scored_path = table_path(data_dir, "scored_flights")
    archive_path = table_path(data_dir, "ontime_records")
    return jobs.fill_labels(
        spark, scored_path, archive_path, target=scratch_folder(spark)
    )


BACKFILL_LABELS_SQL = f"""
    WITH delays AS (
        SELECT {sql.ONTIME_KEY} AS flight_id, max(dep_delay_new) AS depdelay
        FROM ontime_records WHERE dep_delay_new >= 0 AND NOT isnan(dep_delay_new) GROUP BY ALL)
    SELECT flight_id, depdelay, (depdelay >= 40)::DOUBLE AS label, pred_dtree
    FROM scored_flights LEFT JOIN delays USING (flight_id) WHERE scored_flights.label IS NULL"""


def rescore_stored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored flights with the supplied tree, looking up distances in the archive."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("tree_nodes", "scored_flights", "ontime_records")
    )
    return jobs.rescore(spark, *input_paths, target=scratch_folder(spark))


_WITH_ROUTE_DISTANCE = """
    scored_flights LEFT JOIN (
        SELECT origin, dest, distance AS dist FROM ontime_records WHERE isfinite(distance) AND distance > 0
        GROUP BY origin, dest, distance
        QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY count(*) DESC, distance) = 1
    ) USING (origin, dest)"""
RESCORE_STORED_FLIGHTS_SQL = f"""
    {sql.tree_traversal_cte(_WITH_ROUTE_DISTANCE)}
    SELECT numbered.flight_id, numbered.label, numbered.dist, node_class IS NOT NULL AS rescored,
           numbered.pred_dtree AS old_pred, coalesce(node_class, numbered.pred_dtree) AS pred_dtree
    FROM numbered LEFT JOIN stops USING (row_id)"""


def reconcile_stored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights missing from either the keyed table or the archive, and labels that differ between them."""
    return find_discrepancies(
        table(spark, data_dir, "scored_flights"),
        table(spark, data_dir, "ontime_records"),
    )


RECONCILE_STORED_FLIGHTS_SQL = f"""
    WITH archived AS (
        SELECT {sql.ONTIME_KEY} AS flight_id, count(*) AS n, bool_or({sql.PASSES_CLEANING}) AS kept,
               (max(dep_delay_new) FILTER (dep_delay_new BETWEEN 0 AND 'inf') >= 40)::DOUBLE AS archive_label
        FROM ontime_records GROUP BY 1 HAVING flight_id IS NOT NULL)
    SELECT flight_id, coalesce(n, 0) AS n_records, label AS stored_label, archive_label,
           CASE WHEN n IS NULL THEN 'not_in_archive' WHEN label != archive_label THEN 'label_differs'
                WHEN kept AND scored_flights.flight_id IS NULL THEN 'not_stored' END AS problem
    FROM scored_flights FULL JOIN archived USING (flight_id) WHERE problem IS NOT NULL"""


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the version history (SCD Type 2) of each flight's prediction and label from the scored topic."""
    return version_history(read_topics(spark, table_path(data_dir, "scored_messages")))


PREDICTION_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, [label, pred_dtree] IS DISTINCT FROM
                  lag([label, pred_dtree]) OVER (PARTITION BY flight_id ORDER BY sent_at, msg_id) AS changed
        FROM {sql.KEYED_SCORED_MESSAGES}),
    numbered AS (
        SELECT *, sum(changed::INT) OVER (PARTITION BY flight_id ORDER BY sent_at, msg_id)::INT AS version
        FROM marked)
    SELECT flight_id, version, label, pred_dtree, min(sent_at) AS valid_from,
           lead(min(sent_at)) OVER (PARTITION BY flight_id ORDER BY version) AS valid_to,
           count(*) AS n_messages
    FROM numbered GROUP BY flight_id, version, label, pred_dtree"""
