"""Jobs that maintain the keyed table of scored flights and move records to and from topics.

A job that modifies a table writes a new version of it. If ``target`` is set, that version is written
to another keyed table, so a plain Parquet table can be updated without modifying the source.
"""

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offblock.ml.model import load_model
from offblock.operators.messages import (
    accepted,
    get_rejected_messages,
    validate_scored_messages,
)
from offblock.operators.revisions import (
    compare_with_stored,
    lookup_missing_labels,
    merge_report,
    with_route_distance,
)
from offblock.plans.checkpoints import cached, materialize
from offblock.schemas import SCORED
from offblock.sources.files import read_lines, read_ontime
from offblock.sources.json_records import encode_shortest_json
from offblock.sources.keyed_table import read_scored, scored_table
from offblock.sources.origin_layout import write_by_origin
from offblock.sources.storage import Location, Versions
from offblock.sources.topics import create_topic, read_topics

log = logging.getLogger(__name__)


def publish_lines(spark: SparkSession, topic: str, files: str) -> None:
    """Publish each line of ``files`` verbatim as a message with no key."""
    destination = create_topic(spark, topic)
    payloads = read_lines(spark, files).select(F.col("line_text").alias("payload"))
    destination.publish(destination.stamp(payloads), f"files-{uuid.uuid4().hex}")


def merge_backlog(
    spark: SparkSession,
    topics: str,
    table: str,
    set_aside: str,
    target: str | None = None,
) -> DataFrame:
    """Upsert all scored messages from ``topics`` into the table and return a per-flight merge report.

    Each run writes malformed and keyless messages to the dead-letter path ``set_aside`` as a new version.
    """
    with scored_table(spark, target or table).rewriting() as write:
        stored = scored_table(spark, table).read_with_revision()
        with cached(validate_scored_messages(read_topics(spark, topics))) as validated:
            Versions(Location(spark, set_aside)).following().write_parquet(
                get_rejected_messages(validated)
            )
            compared = materialize(compare_with_stored(accepted(validated), stored))
        write(_upsert_rows(stored, compared.where("is_newer")))
    return merge_report(compared)


def fill_labels(
    spark: SparkSession, table: str, archive: str, target: str | None = None
) -> DataFrame:
    """Backfill the labels of flights stored before departure and return those flights."""
    with scored_table(spark, target or table).rewriting() as write:
        stored = scored_table(spark, table).read_with_revision()
        backfilled = materialize(
            lookup_missing_labels(stored, read_ontime(spark, archive))
        )
        write(
            stored.where(F.col("label").isNotNull()).unionByName(
                backfilled.select(*stored.columns)
            )
        )
    return backfilled.select("flight_id", "depdelay", "label", "pred_dtree")


def rescore(
    spark: SparkSession, model: str, table: str, archive: str, target: str | None = None
) -> DataFrame:
    """Rescore stored flights with a saved model or a supplied tree and return the old and new predictions.

    Distance is not stored, so it is looked up by route in ``archive``. Flights that still cannot be
    scored keep their existing prediction. No other column changes, so the job is idempotent.
    """
    observation = Observation()
    with scored_table(spark, target or table).rewriting() as write:
        stored = scored_table(spark, table).read_with_revision()
        flights = with_route_distance(
            stored.withColumnRenamed("pred_dtree", "old_pred"),
            read_ontime(spark, archive),
        )
        result_cols = {
            "rescored": F.col("pred_dtree").isNotNull(),
            "pred_dtree": F.coalesce("pred_dtree", "old_pred"),
        }
        metrics = {
            "n_rescored": "rescored",
            "n_changed": "pred_dtree != old_pred",
            "n_unscorable": "NOT rescored",
        }
        scored = load_model(spark, model).predict(flights).withColumns(result_cols)
        scored = materialize(
            scored.observe(
                observation,
                *(F.expr(f"count_if({metrics[n]}) AS {n}") for n in metrics),
            )
        )
        write(scored.select(*stored.columns))
    log.info("rescored %s: %s", table, observation.get)
    return scored.select(
        "flight_id", "label", "dist", "rescored", "old_pred", "pred_dtree"
    )


def export_json(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write every stored flight as a JSON message, and return each key with its ``payload``."""
    messages = read_scored(spark, table).select(
        "flight_id", encode_shortest_json(SCORED).alias("payload")
    )
    with Location(spark, output).staged() as staging:
        messages.select("payload").write.text(staging.path)
    return messages


def arrange_by_origin(spark: SparkSession, table: str, output: str) -> None:
    """Write a copy of the table laid out for data skipping when filtering by origin airport."""
    write_by_origin(read_scored(spark, table), output)


def _upsert_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = stored.join(updates.select("flight_id"), "flight_id", "left_anti")
    return unchanged.unionByName(updates.select(*stored.columns))
