"""Test the batch jobs against CSV and JSON files on disk. All lines, including malformed ones, are synthetic."""

from datetime import date

import pytest

from offblock.jobs import cleaning, modelling, tables
from offblock.ml.model import ModelStore
from offblock.operators.cleaning import Scope
from offblock.queries import models, streams
from offblock.queries.cleaning import CLEAN_ONTIME_CSV_SQL
from offblock.sources.catalog import table_path
from offblock.sources.files import read_flights, read_ontime
from offblock.sources.keyed_table import read_scored
from offblock.sources.topics import read_topics
from tests.building import (
    CSV_HEADER,
    csv_line,
    collect_dicts,
    flight,
    read_output_lines,
    message,
    ontime,
    read_table,
    scored,
    write_lines,
    write_tables,
)
from tests.by_hand import mean_recall
from tests.comparing import assert_matches_sql, assert_same_rows, duckdb_over

CLEAN_LINE = (
    '{"dofM":2,"dofW":7,"carrier":"DL","fldate":"2024-06-02","flnum":"1213","origin":"BOS","dest":"LGA",'
    '"crsdephour":9,"crsdeptime":930,"depdelay":0.0,"crsarrtime":1045,"arrdelay":0.0,'
    '"crselapsedtime":75.0,"dist":184.0}'
)
KEYED_LINE = (
    '{"_id":"DL_2024-06-02_BOS_LGA_1213","dofW":7,"carrier":"DL","origin":"BOS","dest":"LGA",'
    '"crsdephour":9,"crsdeptime":930,"depdelay":0.0,"crsarrtime":1045,"arrdelay":0.0,'
    '"crselapsedtime":75.0,"dist":184.0}'
)
ONTIME_ROWS = [
    ontime(),
    ontime(carrier="NK"),
    ontime(dest="JFK"),
    ontime(dep_delay_new=None, arr_delay_new=None),
]


@pytest.fixture
def exports(tmp_path):
    write_lines(
        tmp_path / "exports/june.csv", [CSV_HEADER, *map(csv_line, ONTIME_ROWS), ""]
    )
    write_lines(
        tmp_path / "exports/again.csv",
        [f"﻿{CSV_HEADER},\r", f"{csv_line(ontime())},\r", CSV_HEADER],
    )
    return tmp_path / "exports"


def test_loading_keeps_every_record(spark, exports, tmp_path):
    cleaning.load_exports(spark, f"{exports}/*.csv", tmp_path / "typed")
    expected = [tuple(record.values()) for record in [*ONTIME_ROWS, ontime()]]
    assert_same_rows(read_ontime(spark, tmp_path / "typed"), expected)


def test_cleaning_writes_json_lines_and_returns_counts(spark, exports, tmp_path):
    counts = cleaning.clean_exports(spark, exports, tmp_path / "clean")
    assert counts == {"n_raw": 5, "n_complete": 4, "n_airports": 3, "n_kept": 2}
    assert read_output_lines(tmp_path / "clean") == [CLEAN_LINE] * 2
    assert (
        cleaning.clean_exports(
            spark, exports, tmp_path / "other", Scope(carriers=["NK"])
        )["n_kept"]
        == 1
    )
    with pytest.raises(FileExistsError):
        cleaning.clean_exports(spark, exports, tmp_path / "clean")


def test_quarantine_records_file_line_and_reason(spark, exports, tmp_path):
    rejects = (
        cleaning.quarantine_rejects(spark, exports, tmp_path / "rejects")
        .sort("line_id")
        .drop("line_id")
    )
    assert list(map(tuple, rejects.collect())) == [
        ("june.csv", "carrier", None, csv_line(ONTIME_ROWS[1])),
        ("june.csv", "airport", None, csv_line(ONTIME_ROWS[2])),
        (
            "june.csv",
            "incomplete",
            "dep_delay_new,arr_delay_new",
            csv_line(ONTIME_ROWS[3]),
        ),
    ]


def test_write_keyed_flights_quarantines_malformed_lines(spark, tmp_path):
    clean_path = write_lines(
        tmp_path / "clean.json", [CLEAN_LINE, CLEAN_LINE[:30], "heartbeat"]
    )
    assert cleaning.write_keyed_flights(spark, clean_path, tmp_path / "keyed") == {
        "n_lines": 3,
        "n_unreadable": 2,
    }
    assert read_output_lines(tmp_path / "keyed") == [KEYED_LINE]
    assert read_output_lines(tmp_path / "keyed.unreadable") == [
        "heartbeat",
        CLEAN_LINE[:30],
    ]
    assert collect_dicts(read_flights(spark, tmp_path / "keyed")) == [flight()]
    with pytest.raises(FileExistsError):
        cleaning.write_keyed_flights(
            spark, clean_path, tmp_path / "keyed", tmp_path / "elsewhere"
        )


def test_prepare_archive_accepts_csv_exports(spark, exports, tmp_path):
    assert cleaning.prepare_archive(spark, exports, tmp_path / "flights")["n_kept"] == 2
    assert collect_dicts(read_flights(spark, tmp_path / "flights")) == [flight()] * 2


def test_exports_are_read_recursively(spark, exports, tmp_path):
    write_lines(exports / "2024/july.csv", [csv_line(ontime())])
    assert cleaning.prepare_archive(spark, exports, tmp_path / "flights")["n_kept"] == 3


def test_partitioned_archive_preserves_partition_columns(spark, exports, tmp_path):
    read_ontime(spark, exports).write.partitionBy("fl_date", "carrier").parquet(
        str(tmp_path / "archive")
    )
    cleaning.prepare_archive(spark, tmp_path / "archive", tmp_path / "flights")
    assert collect_dicts(read_flights(spark, tmp_path / "flights")) == [flight()] * 2


def test_publish_appends_messages_with_increasing_ids(spark, tmp_path):
    lines = ["", " {broken Å ", "same", "same"]
    topic = tmp_path / "topic"
    tables.publish_lines(spark, topic, write_lines(tmp_path / "first.json", lines))
    tables.publish_lines(spark, topic, write_lines(tmp_path / "second.json", ["later"]))
    messages = read_topics(spark, topic).sort("msg_id").collect()
    assert [row.payload for row in messages] == [*lines, "later"]
    assert len({row.msg_id for row in messages}) == 5


def test_merge_matches_streaming_result_and_is_idempotent(spark, awkward_dir, tmp_path):
    topic = table_path(awkward_dir, "scored_messages")
    target = tmp_path / "table"
    seed = table_path(awkward_dir, "scored_flights")
    first_run = tables.merge_backlog(
        spark, topic, seed, tmp_path / "skipped", target=target
    ).collect()
    assert {row.action for row in first_run} == {"inserted", "updated", "unchanged"}
    skipped = spark.read.parquet(str(tmp_path / "skipped/v00000001"))
    assert skipped.count() + sum(row.n_messages for row in first_run) == len(
        read_table(awkward_dir, "scored_messages")
    )
    assert_matches_sql(
        read_scored(spark, target), awkward_dir, streams.STREAM_STORE_SCORED_SQL
    )

    second_run = tables.merge_backlog(spark, topic, target, tmp_path / "skipped")
    assert {row.action for row in second_run.collect()} == {"unchanged"}
    assert_matches_sql(
        read_scored(spark, target), awkward_dir, streams.STREAM_STORE_SCORED_SQL
    )


def test_stale_backlog_does_not_overwrite_newer_rows(spark, tmp_path):
    new = write_tables(
        tmp_path / "new", scored_messages=[message(2, scored(label=1.0), seconds=60)]
    )
    old = write_tables(
        tmp_path / "old", scored_messages=[message(9, scored(label=None))]
    )
    target = tmp_path / "table"
    skipped = tmp_path / "skipped"
    tables.merge_backlog(
        spark,
        table_path(new, "scored_messages"),
        table_path(new, "scored_flights"),
        skipped,
        target,
    )
    assert (
        tables.merge_backlog(spark, table_path(old, "scored_messages"), target, skipped)
        .first()
        .action
        == "stale"
    )
    assert collect_dicts(read_scored(spark, target)) == [scored(label=1.0)]


def test_backfill_updates_only_missing_labels_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    archive = table_path(awkward_dir, "ontime_records")
    target = tmp_path / "table"
    result = tables.fill_labels(
        spark, table_path(awkward_dir, "scored_flights"), archive, target=target
    )
    labels = dict(result.select("flight_id", "label").collect())
    assert set(labels.values()) == {0.0, 1.0, None}
    expected = [
        tuple((row | {"label": labels.get(row["flight_id"], row["label"])}).values())
        for row in read_table(awkward_dir, "scored_flights")
    ]
    assert_same_rows(read_scored(spark, target), expected)
    assert (
        tables.fill_labels(spark, target, archive).dropna(subset="label").count() == 0
    )
    assert_same_rows(read_scored(spark, target), expected)


def test_training_rerun_after_failure_creates_no_duplicates(
    spark, small_dir, tmp_path, monkeypatch
):
    exports = write_lines(
        tmp_path / "all.csv",
        [row["line_text"] for row in read_table(small_dir, "ontime_lines")],
    )
    work_dir = tmp_path / "work"
    model_dir = tmp_path / "model"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(modelling, "tune", lambda *_: 1 / 0)
        modelling.train_from_exports(spark, exports, work_dir, model_dir)
    assert not model_dir.exists()

    pairs = (
        modelling.train_from_exports(spark, exports, work_dir, model_dir)
        .select("label", "pred_dtree")
        .collect()
    )
    held_out = duckdb_over(small_dir).sql(
        f"FROM ({CLEAN_ONTIME_CSV_SQL}) WHERE month(fldate::DATE) > 2"
    )
    assert len(pairs) == len(held_out) and mean_recall(pairs) > 0.5
    class_report = (
        ModelStore(spark, model_dir)
        .report("test_predictions")
        .where("report = 'class'")
    )
    assert sum(row.countp for row in class_report.collect()) == len(pairs)


def test_archive_scoring_includes_cancelled_flights_and_skips_unknown_codes(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "offblock")
    evening_delay_rows = [
        flight(flight_id=str(i), crsdephour=hour, depdelay=90.0 * (hour > 17))
        for i, hour in enumerate([17, 18] * 40)
    ]
    archive = [
        ontime(crs_dep_time=1749, dep_delay_new=45.0),
        ontime(crs_dep_time=1750, dep_delay_new=None, fl_num=None),
        ontime(origin="LGA"),
        ontime(distance=None),
    ]
    data_dir = write_tables(
        tmp_path, train_flights=evening_delay_rows, ontime_records=archive
    )
    day = date(2024, 6, 2)
    expected = [
        (day, "DL", "1213", "BOS", "LGA", 1.0, 0.0),
        (day, "DL", None, "BOS", "LGA", None, 1.0),
    ]
    assert_same_rows(models.batch_score_archive(spark, data_dir), expected)
    assert "'n_unscorable': 2" in caplog.text
