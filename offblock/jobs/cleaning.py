"""Batch jobs that transform raw on-time exports into clean flight records."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offblock.operators import cleaning
from offblock.operators.cleaning import DEFAULT_SCOPE, Scope
from offblock.schemas import CLEAN, FLIGHT, KEYED, ONTIME
from offblock.sources.csv_records import csv_records
from offblock.sources.files import (
    read_lines,
    read_ontime,
    write_json_lines,
    write_lines_with_rejects,
)
from offblock.sources.json_records import decode_json, encode_json
from offblock.sources.storage import Location

log = logging.getLogger(__name__)


def load_exports(spark: SparkSession, exports: str, output: str) -> None:
    """Load CSV exports into a typed Parquet table. No records are dropped; malformed fields become null."""
    Location(spark, output).write_parquet(
        csv_records(read_lines(spark, exports)).select(*ONTIME.names)
    )


def clean_exports(
    spark: SparkSession, exports: str, output: str, scope: Scope = DEFAULT_SCOPE
) -> dict[str, int]:
    """Write the complete records within ``scope`` as cleaned JSON lines and return the record counts."""
    with counted_funnel(csv_records(read_lines(spark, exports)), scope) as (
        raw_df,
        counts,
    ):
        write_json_lines(cleaning.clean(raw_df, scope), output, CLEAN)
    return counts


def quarantine_rejects(
    spark: SparkSession, exports: str, output: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write the lines rejected during cleaning to Parquet, with their rejection reasons, and return them."""
    rejected_df = cleaning.rejects(csv_records(read_lines(spark, exports)), scope)
    output_location = Location(spark, output)
    output_location.write_parquet(rejected_df)
    return output_location.read_parquet(rejected_df.schema)


def write_keyed_flights(
    spark: SparkSession, cleaned: str, output: str, rejects_dir: str | None = None
) -> dict[str, int]:
    """Add the flight key to cleaned JSON lines, write them to ``output`` and return the line counts.

    Malformed lines are written unchanged to ``rejects_dir``, which defaults to ``<output>.unreadable``.
    """
    observation = Observation()
    decoded_df = decode_json(read_lines(spark, cleaned), "line_text", CLEAN).observe(
        observation,
        F.count("*").alias("n_lines"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
    )
    keyed_df = cleaning.add_key(decoded_df, carry=["readable", "line_text"])
    output_line = F.when(F.col("readable"), encode_json(KEYED)).otherwise(
        F.col("line_text")
    )
    rejects_dir = rejects_dir or f"{Location(spark, output).path}.unreadable"
    write_lines_with_rejects(
        keyed_df, output_line, F.col("readable"), output, rejects_dir
    )
    log.info("keyed %s: %s", cleaned, observation.get)
    return observation.get


def prepare_archive(
    spark: SparkSession, archive: str, output: str, scope: Scope = DEFAULT_SCOPE
) -> dict[str, int]:
    """Clean on-time records and add flight keys in a single pass, write JSON lines and return the record counts."""
    with counted_funnel(read_ontime(spark, archive), scope) as (raw_df, counts):
        write_json_lines(cleaning.to_flights(raw_df, scope), output, FLIGHT)
    return counts


@contextmanager
def counted_funnel(
    records: DataFrame, scope: Scope
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Observe raw, complete and retained record counts during the ``with`` block's action, avoiding an extra scan.

    The yielded dictionary is populated and logged when the block exits.
    """
    observation, counts = Observation(), {}
    yield records.observe(
        observation, F.count("*").alias("n_raw"), *scope.funnel()
    ), counts
    counts.update(observation.get)
    log.info("cleaning funnel: %s", counts)
