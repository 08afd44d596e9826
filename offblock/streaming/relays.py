"""Streams that validate, deduplicate and enrich the flight topic before scoring."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.flights import has_features, is_key_missing
from offblock.ml.categories import Vocabulary
from offblock.operators.archive_reports import CARRIER_ROUTE, route_history
from offblock.operators.messages import decode_messages, screen
from offblock.plans.joins import SizedTable, lookup_join
from offblock.schemas import FLIGHT, FLIGHT_WITH_HISTORY, MESSAGE
from offblock.sources.files import read_flights, read_ontime
from offblock.sources.json_records import encode_json
from offblock.sources.topics import create_topic, subscribe
from offblock.streaming.runner import (
    LIVE,
    DeadLetters,
    BatchHandler,
    MicroBatch,
    TriggerConfig,
    buffered,
    start,
)

# Deduplicate within salt buckets first, so a heavily duplicated payload does not skew one partition.
_DEDUP_SALT_BUCKETS = 256


def start_validating(
    spark: SparkSession,
    topics: str,
    train_path: str,
    output_topic: str,
    folder: str,
    trigger_config: TriggerConfig = LIVE,
) -> StreamingQuery:
    """Forward valid messages unchanged and write the rest as dead letters.

    A message is valid if a model trained on ``train_path`` can score it and the table can store it.
    """
    vocabulary = Vocabulary.learn(read_flights(spark, train_path))
    publish_valid = DeadLetters(spark, folder).diverting(
        create_topic(spark, output_topic).publish
    )

    def validate_batch(batch: MicroBatch) -> None:
        validated_df = screen(
            vocabulary.flag_unseen(batch.rows),
            no_key=is_key_missing(),
            missing_feature=~has_features(),
            unseen_category=F.col("unseen"),
            negative_delay=F.col("depdelay") < 0,
        )
        publish_valid(
            replace(batch, rows=validated_df.select(*MESSAGE.names, "reason"))
        )

    flights_df = decode_messages(subscribe(spark, topics, trigger_config.limit), FLIGHT)
    return start(
        flights_df,
        folder,
        trigger_config,
        _make_lookup_handler(vocabulary.counts, validate_batch),
    )


def start_deduplicating(
    spark: SparkSession,
    topics: str,
    output_topic: str,
    folder: str,
    trigger_config: TriggerConfig = LIVE,
) -> StreamingQuery:
    """Publish each distinct payload once, no matter how late its duplicates arrive.

    The state store holds SHA-256 digests rather than full payloads.
    """
    deduplicated_df = (
        subscribe(spark, topics, trigger_config.limit)
        .where(F.col("payload").isNotNull())
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))
        .withColumn("salt", F.pmod(F.hash("msg_id"), F.lit(_DEDUP_SALT_BUCKETS)))
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
    )
    sink = create_topic(spark, output_topic)
    return start(
        deduplicated_df,
        folder,
        trigger_config,
        lambda batch: sink.publish(batch.rows, batch.name),
    )


def start_enriching_with_history(
    spark: SparkSession,
    topics: str,
    archive_path: str,
    output_topic: str,
    folder: str,
    trigger_config: TriggerConfig = LIVE,
) -> StreamingQuery:
    """Publish each parseable flight enriched with its carrier's route history as of stream startup."""
    history = SizedTable.of(route_history(read_ontime(spark, archive_path)))
    sink = create_topic(spark, output_topic)

    def enrich_batch(batch: MicroBatch) -> None:
        enriched_df = lookup_join(batch.rows, history, CARRIER_ROUTE).fillna(
            0, ["n_history"]
        )
        sink.publish(
            enriched_df.withColumn("payload", encode_json(FLIGHT_WITH_HISTORY)),
            batch.name,
        )

    flights_df = decode_messages(
        subscribe(spark, topics, trigger_config.limit), FLIGHT
    ).where("readable")
    return start(
        flights_df.drop("payload"),
        folder,
        trigger_config,
        _make_lookup_handler(history, enrich_batch),
    )


def _make_lookup_handler(lookup: SizedTable, handler: BatchHandler) -> BatchHandler:
    """Cache each batch if the lookup table is large, since the join makes an extra pass to detect hot keys."""
    return handler if lookup.is_small else buffered(handler)
