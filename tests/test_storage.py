"""Tests for storage locations, keyed tables, the origin-partitioned copy, and topics."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offblock.schemas import (
    LONG,
    MESSAGE,
    MESSAGE_ORDER,
    SCORED,
    make_schema,
    extend_schema,
)
from offblock.sources import day_log, keyed_table
from offblock.sources.catalog import table, table_path
from offblock.sources.day_log import DayPartitionedLog
from offblock.sources.keyed_table import scored_table
from offblock.sources.origin_layout import read_by_origin, write_by_origin
from offblock.sources.storage import Location, Versions
from offblock.sources.topics import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.building import NOON, collect_dicts, make_df, message, scored
from tests.comparing import assert_same_rows, plan_of

VERSIONED_SCORED_SCHEMA = extend_schema(
    SCORED, **{field.name: field.dataType for field in MESSAGE_ORDER}
)


def changes(spark, *rows):
    """Build a DataFrame of upserts from (key, minutes after noon, carrier) tuples."""
    records = [
        scored(
            flight_id=key,
            carrier=carrier,
            sent_at=NOON + timedelta(minutes=minutes),
            msg_id=minutes,
        )
        for key, minutes, carrier in rows
    ]
    return make_df(spark, records, VERSIONED_SCORED_SCHEMA)


def carriers(stored_table):
    return sorted(
        map(tuple, stored_table.read().select("flight_id", "carrier").collect())
    )


@pytest.fixture
def stored(spark, tmp_path):
    seeded_table = scored_table(spark, tmp_path / "table")
    seeded_table.create(
        make_df(spark, [scored(flight_id=key, carrier="seed") for key in "ab"], SCORED)
    )
    return seeded_table


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(PySparkException):
        Location(spark, tmp_path / "out").write_parquet(
            spark.range(9).selectExpr("1 / (id - 8)")
        )
    assert list(tmp_path.iterdir()) == []


def test_write_to_existing_directory_fails_without_modifying_it(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).write_parquet(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_upsert_keeps_entire_latest_revision_regardless_of_arrival_order(spark, stored):
    stored.upsert(
        changes(
            spark, ("b", 5, None), ("b", 4, "older"), ("c", 1, "new"), ("C", 1, "other")
        ),
        "first",
    )
    stored.upsert(changes(spark, ("b", 3, "late"), ("c", 2, "corrected")), "second")
    assert carriers(stored) == [
        ("C", "other"),
        ("a", "seed"),
        ("b", None),
        ("c", "corrected"),
    ]


def test_compaction_preserves_rows_and_revisions_and_avoids_shuffle_on_read(
    spark, stored
):
    stored.upsert(changes(spark, ("b", 5, "new")), "first")
    stored.compact()
    assert "Exchange" not in plan_of(stored.read())
    stored.upsert(changes(spark, ("b", 3, "late")), "second")
    assert carriers(stored) == [("a", "seed"), ("b", "new")]


@pytest.mark.parametrize(
    ("rewrite_share", "superseded"),
    [(0, ["v00000001", "v00000002"]), (99, ["v00000002"])],
)
def test_table_compacts_automatically(
    spark, stored, monkeypatch, rewrite_share, superseded
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_UPSERTS", 3)
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", rewrite_share)
    for minutes in (3, 9, 1, 4, 2, 5):
        stored.upsert(
            changes(
                spark,
                ("b", minutes, f"at {minutes}"),
                ("c", -minutes, f"at {-minutes}"),
            ),
            f"batch-{minutes}",
        )
    assert carriers(stored) == [("a", "seed"), ("b", "at 9"), ("c", "at -1")]
    assert [Path(path).name for path in stored.superseded()] == superseded


def test_lookup_with_pending_upserts_scans_full_base_rows_once_with_pushdown(
    spark, stored
):
    stored.upsert(changes(spark, ("b", 5, "new"), ("b", 4, "seed")), "first")
    stored.upsert(changes(spark, ("c", 1, "seed")), "second")
    lookup_df = stored.read().where("carrier = 'seed' AND origin = 'BOS'")
    scans = [
        node
        for node in plan_of(lookup_df, "formatted").split("\n\n")
        if "/rows]" in node
    ]
    (wide_scan,), (narrow_scan,) = (
        [scan for scan in scans if ("pred_dtree" in scan) == is_wide]
        for is_wide in (True, False)
    )
    assert (
        "EqualTo(origin,BOS)" in wide_scan
        and "struct<flight_id:string,sent_at:timestamp,msg_id:bigint>" in narrow_scan
    )
    assert sorted(row.flight_id for row in lookup_df.collect()) == ["a", "c"]


def test_upsert_without_revision_replaces_seed_row(spark, stored):
    stored.upsert(
        make_df(spark, [scored(flight_id="b", carrier="new")], SCORED), "first"
    )
    assert carriers(stored) == [("a", "seed"), ("b", "new")]


def test_upsert_writes_deduplicated_sorted_rows(spark, stored):
    stored.upsert(
        changes(
            spark, *((key, minutes, "new") for minutes in range(9) for key in "dbc")
        ),
        "first",
    )
    written = pq.read_table(f"{stored.location.path}/v00000001/changes/first")
    assert (written["flight_id"].to_pylist(), written["msg_id"].to_pylist()) == (
        ["b", "c", "d"],
        [8] * 3,
    )


def test_day_log_compaction_keeps_each_row_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(day_log, "PARTS_PER_FOLD", 2)
    log = DayPartitionedLog(
        Location(spark, tmp_path),
        make_schema(id=LONG),
        F.expr("id % 2 - 1"),
        order=["id"],
    )
    for batch_id in [*range(15), 3]:
        log.append(spark.range(4 * batch_id, 4 * batch_id + 4), f"batch-{batch_id}")
    assert log.days() == [-1, 0]
    assert sorted(row.id for row in log.read([0, 7]).collect()) == list(range(1, 60, 2))
    assert len(log.read([0]).inputFiles()) == 4


def test_backlog_is_written_by_multiple_tasks_with_one_file_per_day(spark, tmp_path):
    log = DayPartitionedLog(
        Location(spark, tmp_path),
        make_schema(id=LONG),
        F.expr("pmod(id, 12)"),
        order=["id"],
    )
    original_conf = spark.conf.getAll
    log.append(spark.range(40_000).select(F.xxhash64("id").alias("id")), "backlog")
    task_ids = [file.name.split("-")[1] for file in tmp_path.rglob("part-*.parquet")]
    assert len(task_ids) == 12 and len(set(task_ids)) > 1
    assert log.read(log.days()).count() == 40_000
    assert spark.conf.getAll == original_conf


def test_replayed_upsert_does_not_revert_rewrite(spark, stored):
    stored.upsert(changes(spark, ("b", 5, "zz")), "first")
    with stored.rewriting() as write:
        write(stored.read_with_revision().withColumn("carrier", F.lit("repaired")))
    stored.upsert(changes(spark, ("b", 5, "zz")), "first")
    assert carriers(stored) == [("a", "repaired"), ("b", "repaired")]


def test_failed_rewrite_leaves_table_readable(stored):
    with pytest.raises(PySparkException), stored.rewriting() as write:
        write(
            stored.read().withColumn(
                "carrier", F.raise_error(F.col("flight_id")).cast("string")
            )
        )
    stored.create(stored.read().limit(0))
    assert carriers(stored) == [("a", "seed"), ("b", "seed")]


def test_rewrite_aborts_on_concurrent_upsert(spark, stored):
    with pytest.raises(RuntimeError, match="another job"), stored.rewriting() as write:
        write(stored.read())
        stored.upsert(changes(spark, ("b", 5, "new")), "meanwhile")
    assert carriers(stored) == [("a", "seed"), ("b", "new")]


def test_read_is_consistent_during_concurrent_compaction(spark, stored, monkeypatch):
    stored.upsert(changes(spark, ("b", 5, "new")), "first")

    def list_then_compact(versions):
        monkeypatch.undo()
        version_numbers = versions.numbers()
        stored.compact()
        return version_numbers

    monkeypatch.setattr(Versions, "numbers", list_then_compact)
    assert carriers(stored) == [("a", "seed"), ("b", "new")]


def test_compaction_rejects_plain_parquet_table(spark, awkward_dir):
    plain_table = scored_table(spark, table_path(awkward_dir, "scored_flights"))
    with pytest.raises(ValueError, match="holds other data"):
        plain_table.compact()


def test_lookup_by_origin_prunes_other_partitions(spark, awkward_dir, tmp_path):
    flights_df = table(spark, awkward_dir, "scored_flights")
    copy_path = tmp_path / "copy"
    write_by_origin(flights_df, copy_path)
    for origin in ("ATL", "atl", "ATL ", "", "nowhere"):
        assert_same_rows(
            read_by_origin(spark, copy_path, origin),
            flights_df.where(F.col("origin") == origin),
        )

    lookup_df = read_by_origin(spark, copy_path, "SFO")
    (target_partition,) = {
        Path(name).parent.name
        for (name,) in lookup_df.select(F.input_file_name()).collect()
    }
    other_files = [
        part_file
        for part_file in copy_path.rglob("part-*")
        if part_file.parent.name != target_partition
    ]
    for part_file in other_files:
        part_file.write_text("deliberately corrupted for the test")
    assert (
        len(other_files) > 5
        and len(lookup_df.collect()) == flights_df.where("origin = 'SFO'").count()
    )


def test_open_topic_parses_kafka_urls(spark):
    topic = open_topic(spark, "kafka://one:9092;two:9092/flights")
    assert isinstance(topic, KafkaTopic) and topic.name == "flights"
    assert topic.read_options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


def test_kafka_records_preserve_forwarded_message_id_and_timestamp(spark):
    messages_df = make_df(
        spark, [message(7, "Å", seconds=0.000001), {"payload": "fresh"}], MESSAGE
    )
    appended_at = NOON + timedelta(days=1)
    broker_columns = {
        "partition": F.lit(2),
        "offset": F.lit(5).cast("long"),
        "timestamp": F.lit(appended_at),
    }
    assert collect_dicts(
        from_kafka_records(to_kafka_records(messages_df).withColumns(broker_columns))
    ) == [
        message(7, "Å", seconds=0.000001) | {"shard": 2},
        {
            "msg_id": 5 * 65536 + 2,
            "shard": 2,
            "sent_at": appended_at,
            "payload": "fresh",
        },
    ]
