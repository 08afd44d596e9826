"""Builders for small test inputs. All flight data is synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.schemas import JSON_NAMES, ONTIME
from offblock.sources.catalog import TABLES, table_path

CSV_HEADER = ",".join(name.upper() for name in ONTIME.names)
NOON = datetime(2024, 9, 2, 12, tzinfo=timezone.utc)


def ontime(**overrides) -> dict:
    return {
        "day_of_month": 2,
        "day_of_week": 7,
        "fl_date": date(2024, 6, 2),
        "carrier": "DL",
        "fl_num": "1213",
        "origin": "BOS",
        "dest": "LGA",
        "crs_dep_time": 930,
        "dep_delay_new": 0.0,
        "crs_arr_time": 1045,
        "arr_delay_new": 0.0,
        "crs_elapsed_time": 75.0,
        "distance": 184.0,
    } | overrides


def flight(**overrides) -> dict:
    return {
        "flight_id": "DL_2024-06-02_BOS_LGA_1213",
        "dofw": 7,
        "carrier": "DL",
        "origin": "BOS",
        "dest": "LGA",
        "crsdephour": 9,
        "crsdeptime": 930.0,
        "depdelay": 0.0,
        "crsarrtime": 1045.0,
        "arrdelay": 0.0,
        "crselapsedtime": 75.0,
        "dist": 184.0,
    } | overrides


def scored(**overrides) -> dict:
    schedule = {
        name: value
        for name, value in flight().items()
        if name not in ("depdelay", "arrdelay", "dist")
    }
    return schedule | {"label": 0.0, "pred_dtree": 0.0} | overrides


def message(msg_id: int, content: dict | str | None, seconds: float = 0) -> dict:
    payload = json_line(content) if isinstance(content, dict) else content
    return {
        "msg_id": msg_id,
        "shard": msg_id % 3,
        "sent_at": NOON + timedelta(seconds=seconds),
        "payload": payload,
    }


def json_line(record: dict) -> str:
    return json.dumps(
        {JSON_NAMES.get(name, name): value for name, value in record.items()},
        ensure_ascii=False,
    )


def csv_line(record: dict) -> str:
    return ",".join("" if value is None else str(value) for value in record.values())


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every catalog table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of all Spark part files under ``folder``."""
    return sorted(
        line
        for part in Path(folder).rglob("part-*")
        for line in part.read_text("utf-8").split("\n")[:-1]
    )
