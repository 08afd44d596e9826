"""Check that inputs are either read in full or rejected. All test files, including malformed ones, are synthetic."""

import json
import math
import random
import struct
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from offblock.jobs.tables import export_json
from offblock.schemas import FLIGHT
from offblock.sources.catalog import table_path
from offblock.sources.files import read_flights
from tests.building import (
    arrow_table,
    collect_dicts,
    flight,
    json_line,
    read_output_lines,
    scored,
    write_lines,
    write_tables,
)


def write_parquet(base_dir, *names):
    for name in names:
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        table = arrow_table([flight()], FLIGHT)
        pq.write_table(
            table.drop_columns(["carrier"] * ("carrier=" in name)), base_dir / name
        )


@pytest.mark.parametrize(
    ("names", "given"),
    [
        (["in/may/a.parquet"], "in"),
        (["in/a.parquet", "in/may 1%/b.parquet"], "in"),
        (["in/a.parquet", "in/may/b.parquet"], "in/*"),
        (["in/000000_0", "in/a b/000001_0"], "in"),
        (["in/000000_0"], "in/000000_0"),
        (["in/carrier=DL/a.parquet"], "in/carrier=D*"),
        (["in/carrier=DL/a.parquet"], "in/carrier=DL"),
        (["in/all/carrier=DL/a.parquet"], "in"),
        (["in/load=1/a.parquet", "in/b.parquet"], "in"),
    ],
)
def test_reads_all_parquet_files(spark, tmp_path, names, given):
    write_parquet(tmp_path, *names)
    assert collect_dicts(read_flights(spark, tmp_path / given)) == [flight()] * len(
        names
    )


@pytest.mark.parametrize(
    "other", ["b.parquet", "may/b.parquet", "may/carrier=DL/b", "carrier=UA/may/b"]
)
def test_rejects_inconsistent_partition_layout(spark, tmp_path, other):
    write_parquet(tmp_path, "carrier=DL/a.parquet", other)
    with pytest.raises(ValueError, match="mixes partition folders"):
        read_flights(spark, tmp_path)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [("{}", "both Parquet"), ("\0\1\2", "neither Parquet nor text")],
)
def test_rejects_mixed_and_unknown_formats(spark, tmp_path, line, complaint):
    write_parquet(tmp_path, "a.parquet")
    write_lines(tmp_path / "more/b", [line])
    with pytest.raises(ValueError, match=complaint):
        read_flights(spark, tmp_path)


def test_explicit_format_overrides_file_extension(spark, tmp_path):
    write_parquet(tmp_path, "table.json")
    write_lines(tmp_path / "lines.parquet", [json_line(flight())])
    for source in (
        f"parquet::{tmp_path}/table.json",
        f"text::{tmp_path}/lines.parquet",
    ):
        assert collect_dicts(read_flights(spark, source)) == [flight()]


def test_counts_malformed_lines_and_rejects_fully_malformed_input(
    spark, tmp_path, caplog
):
    assert (
        read_flights(
            spark,
            write_lines(tmp_path / "some", ["{cut", json_line(flight()), "", "{} x"]),
        ).count()
        == 1
    )
    assert "skipping 2 unreadable lines of the 3" in caplog.text
    assert read_flights(spark, write_lines(tmp_path / "empty", [])).isEmpty()
    with pytest.raises(ValueError, match="none of the 2 lines"):
        read_flights(spark, write_lines(tmp_path / "none", ["a,b", "1,2"]))


def test_exported_doubles_use_shortest_round_trip_representation(spark, tmp_path):
    rng = random.Random(0)
    values = [
        2e23,
        1e23,
        2.82879384806159e17,
        *(2.0**power for power in range(-1022, 1024)),
    ]
    values += [
        float(f"{rng.randint(-9999, 9999)}e{rng.randint(-30, 30)}") for _ in range(4000)
    ]
    values += [
        x
        for x in struct.unpack("4000d", rng.randbytes(32_000))
        if math.isfinite(x) and abs(x) > 1e-307
    ]
    rows = [
        scored(flight_id=f'"label":{i}', crsdeptime=None, label=value)
        for i, value in enumerate(values)
    ]
    scored_path = table_path(
        write_tables(tmp_path, scored_flights=rows), "scored_flights"
    )
    payloads = [
        row.payload
        for row in export_json(spark, scored_path, tmp_path / "out").collect()
    ]

    assert '"label":2.0E23,' in payloads[0] and '"label":1.0E23,' in payloads[1]
    assert read_output_lines(tmp_path / "out") == sorted(payloads)
    for value, payload in zip(values, payloads, strict=True):
        exported = json.loads(payload, parse_float=Decimal)["label"]
        shortest = Decimal(repr(value))
        assert float(exported) == value
        assert len(exported.normalize().as_tuple().digits) == len(
            shortest.normalize().as_tuple().digits
        )
