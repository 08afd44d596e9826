"""Decode topic messages and validate them for scoring or storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.functions.choices import first_matching_condition
from offblock.functions.flights import is_key_missing
from offblock.schemas import MESSAGE, SCORED, only
from offblock.sources.json_records import decode_json


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each message's JSON payload, adding its fields and a ``readable`` flag."""
    return decode_json(messages, "payload", schema)


def decode_keyed_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode the key and the given fields of scored messages, dropping messages without a key."""
    return decode_messages(messages, only(SCORED, "flight_id", *fields)).where(
        ~is_key_missing()
    )


def screen(decoded: DataFrame, **rejection_rules: Column) -> DataFrame:
    """Add a rejection ``reason`` to each decoded message, or null if it is valid.

    The reason is ``unreadable``, or else the name of the first match in ``rejection_rules``.
    """
    return decoded.withColumn(
        "reason",
        first_matching_condition({"unreadable": ~F.col("readable"), **rejection_rules}),
    )


def validate_scored_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate scored messages for the keyed table, which only requires a key.

    Only rejected messages keep their payload, which more than halves the cached data.
    """
    validated = screen(decode_messages(messages, SCORED), no_key=is_key_missing())
    return validated.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid messages with their decoded fields."""
    return validated.where(F.col("reason").isNull())


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages in their raw form, with the rejection reason."""
    return validated.where(F.col("reason").isNotNull()).select(*MESSAGE.names, "reason")
