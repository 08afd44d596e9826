"""Clean CSV exports as they arrive and upsert them, so that corrections replace earlier records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.cleaning import DEFAULT_SCOPE, Scope, to_flights
from offblock.schemas import FLIGHT, LINE, LONG, TEXT, TIMESTAMP, make_schema
from offblock.sources.csv_records import csv_records
from offblock.sources.formats import PARQUET, open_input
from offblock.sources.keyed_table import KeyedTable
from offblock.sources.storage import Location
from offblock.streaming.runner import LIVE, MicroBatch, TriggerConfig, start

# Ordering columns for deduplication: the latest line per flight is kept. Parquet input has only
# line_id; for text files, line_id is the position within the file split that one task reads.
_LINE_ORDER = make_schema(
    file_time=TIMESTAMP, file_path=TEXT, block_start=LONG, line_id=LONG
)


def flight_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of cleaned flights."""
    return KeyedTable(Location(spark, path), FLIGHT, ["flight_id"], _LINE_ORDER)


def start_ingesting(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    folder: str,
    pace: TriggerConfig = LIVE,
    scope: Scope = DEFAULT_SCOPE,
) -> StreamingQuery:
    """Watch ``input_path`` for new files and upsert the complete flight records within ``scope``."""
    table = flight_table(spark, table_path)
    table.create()
    lines_df = _read_line_stream(*open_input(spark, input_path), pace)
    order_cols = [name for name in _LINE_ORDER.names if name in lines_df.columns]

    def upsert_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows
        if "line_id" not in order_cols:
            # Row IDs cannot be generated on a stream, so add them to the micro-batch, which is still in file order.
            batch_df = batch_df.withColumn("line_id", F.monotonically_increasing_id())
        table.upsert(batch_df, batch.name)

    return start(
        to_flights(csv_records(lines_df), scope, carry=order_cols),
        folder,
        pace,
        upsert_batch,
    )


def _read_line_stream(
    source: Location, input_format: str, pace: TriggerConfig
) -> DataFrame:
    reader = source.watcher(pace.limit.files)
    if input_format == PARQUET:
        return reader.schema(LINE).parquet(source.path)
    return reader.text(source.path).selectExpr(
        "_metadata.file_modification_time AS file_time",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
