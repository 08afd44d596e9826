"""Topics of unkeyed text messages: ``msg_id``, ``shard``, ``sent_at`` and ``payload``.

A topic address is either a path, for messages stored as Parquet, or ``kafka://host:port/name``,
with additional brokers separated by semicolons. Multiple addresses are separated by commas.

Jobs preserve ``msg_id`` and ``sent_at`` when forwarding a message, so that downstream consumers
can still determine the order of messages for the same flight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.schemas import MESSAGE
from offblock.sources.storage import Location

_KAFKA_SCHEME = "kafka://"

# Number of low bits in a derived msg_id that hold the Kafka partition; the rest hold the offset.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class BatchLimit:
    """Maximum input per micro-batch. Any remaining backlog is processed in later batches."""

    files: int = 1_000
    kafka_messages: int = 100_000_000


class FolderTopic:
    """A topic backed by Parquet files. Each batch is published exactly once, to its own subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self._location = Location(spark, path)
        self.name = self._location.name.removesuffix(".parquet")

    def create(self) -> None:
        """Create the topic directory, so that consumers can subscribe before the first batch is published."""
        self._location.make_folder()

    def read(self) -> DataFrame:
        return self._location.read_batches(MESSAGE)

    def subscribe(self, limit: BatchLimit) -> DataFrame:
        return (
            self._location.watcher(limit.files)
            .schema(MESSAGE)
            .parquet(self._location.path)
        )

    def stamp(self, payloads_df: DataFrame) -> DataFrame:
        """Add message metadata, using the current time and IDs above the topic's highest ``msg_id``."""
        max_msg_id = (
            None
            if self._location.is_empty()
            else self.read().agg(F.max("msg_id")).first()[0]
        )
        return _with_message_metadata(
            payloads_df, F.monotonically_increasing_id() + (max_msg_id or 0) + 1
        )

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        (self._location / batch_name).write_parquet_once(
            messages_df.select(*MESSAGE.names)
        )


class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    def __init__(self, spark: SparkSession, address: str):
        brokers, _, self.name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        if not brokers or not self.name:
            raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {address}")
        self._spark = spark
        self._cluster = {"kafka.bootstrap.servers": brokers.replace(";", ",")}
        self.read_options = self._cluster | {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Split offset ranges so that parallelism is not limited by the topic's partition count.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    def create(self) -> None:
        """Do nothing: Kafka topics are created on the broker."""

    def read(self) -> DataFrame:
        return from_kafka_records(
            self._spark.read.format("kafka").options(**self.read_options).load()
        )

    def subscribe(self, limit: BatchLimit) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(**self.read_options)
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", limit.kafka_messages).load()
        )

    def stamp(self, payloads_df: DataFrame) -> DataFrame:
        """Add message metadata with the current time. ``msg_id`` is left null and derived from offsets on read."""
        return _with_message_metadata(payloads_df, F.lit(None).cast("long"))

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self._cluster, topic=self.name
        ).save()


def open_topic(spark: SparkSession, address: str) -> FolderTopic | KafkaTopic:
    address = str(address).strip()
    return (
        KafkaTopic(spark, address)
        if address.startswith(_KAFKA_SCHEME)
        else FolderTopic(spark, address)
    )


def create_topic(spark: SparkSession, address: str) -> FolderTopic | KafkaTopic:
    """Open a topic for publishing, creating its directory if it is file-backed."""
    topic = open_topic(spark, address)
    topic.create()
    return topic


def read_topics(spark: SparkSession, addresses: str) -> DataFrame:
    """Read all messages currently in the topics as a batch DataFrame."""
    return reduce(
        DataFrame.union, (topic.read() for topic in _open_topics(spark, addresses))
    )


def subscribe(spark: SparkSession, addresses: str, limit: BatchLimit) -> DataFrame:
    """Stream messages starting from the earliest, adding a ``topic`` column with the source topic's name."""
    streams = (
        topic.subscribe(limit).withColumn("topic", F.lit(topic.name))
        for topic in _open_topics(spark, addresses)
    )
    return reduce(DataFrame.union, streams)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Headers set upstream take precedence over Kafka's own metadata."""

    def parse_header(name: str) -> Column:
        return F.expr(
            f"try_cast(string(get(filter(headers, h -> h.key = '{name}'), 0).value) AS long)"
        )

    derived_msg_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return records_df.select(
        F.coalesce(parse_header("msg_id"), derived_msg_id).alias("msg_id"),
        F.col("partition").alias("shard"),
        F.coalesce(F.timestamp_micros(parse_header("sent_at")), "timestamp").alias(
            "sent_at"
        ),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the payload as the value and ``msg_id`` and ``sent_at`` as headers."""
    header_values = {"msg_id": F.col("msg_id"), "sent_at": F.unix_micros("sent_at")}
    headers = (
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return messages_df.select(
        F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )


def _open_topics(spark: SparkSession, addresses: str) -> list[FolderTopic | KafkaTopic]:
    unique_addresses = dict.fromkeys(
        address.strip() for address in str(addresses).split(",")
    )
    return [open_topic(spark, address) for address in unique_addresses]


def _with_message_metadata(payloads_df: DataFrame, msg_id: Column) -> DataFrame:
    return payloads_df.select(
        msg_id.alias("msg_id"),
        F.spark_partition_id().alias("shard"),
        F.current_timestamp().alias("sent_at"),
        "payload",
    )
