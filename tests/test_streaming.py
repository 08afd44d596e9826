"""Check that streaming results are unaffected by micro-batch boundaries and crashes."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offblock.ml.categories import Vocabulary
from offblock.ml.model import DelayModel, ModelStore
from offblock.ml.training import tune
from offblock.ml.tree import Node, Tree
from offblock.operators.messages import decode_messages, validate_scored_messages
from offblock.queries import named_queries, streams
from offblock.schemas import FLIGHT, MESSAGE, SCORED, SCORED_BY_VERSION
from offblock.sources import day_log, keyed_table
from offblock.sources.catalog import TABLES, table, table_path
from offblock.sources.keyed_table import read_scored
from offblock.sources.storage import Location
from offblock.sources.topics import BatchLimit, create_topic, read_topics
from offblock.streaming import (
    confusion,
    ingest,
    monitors,
    outcomes,
    relays,
    scorers,
    serving,
)
from offblock.streaming.runner import CATCH_UP, DeadLetters, MicroBatch, TriggerConfig
from tests.building import (
    CSV_HEADER,
    NOON,
    arrow_table,
    csv_line,
    collect_dicts,
    flight,
    make_df,
    message,
    ontime,
    read_table,
    scored,
    write_lines,
)
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_sql

STREAMING_INPUTS = ("flight_messages", "scored_messages", "ontime_lines")
STREAM_QUERIES_WITH_SQL = [
    query
    for name, query in named_queries().items()
    if name.startswith("stream_") and get_reference_sql(query)
]
MICRO_BATCH_COUNT = 3
SECONDS_PER_DAY = 86_400
FAST_TRIGGER = TriggerConfig("50 milliseconds")
ONE_FILE_PER_TRIGGER = TriggerConfig(None, BatchLimit(files=1))


@pytest.fixture
def crashing(spark, monkeypatch):
    """Inject a crash after each output a stream publishes. Return a helper that retries until success."""
    original_move_to = Location.move_to

    def move_and_crash(source, target):
        original_move_to(source, target)
        if spark.sparkContext.getLocalProperty("sql.streaming.queryId"):
            raise ConnectionError("crash made up for the test")

    def retry_until_success(operation, after_crash=lambda: None):
        for crash_count in range(10):
            try:
                result = operation()
            except StreamingQueryException as exc:
                assert "crash made up" in str(exc)
                after_crash()
            else:
                assert crash_count
                return result
        pytest.fail("the stream makes no progress")

    monkeypatch.setattr(Location, "move_to", move_and_crash)
    return retry_until_success


@pytest.fixture
def rough_run(spark, awkward_dir, tmp_path, monkeypatch, crashing):
    """Return a helper that runs a query on out-of-order input batches with injected crashes."""
    monkeypatch.setattr(streams, "scratch_folder", lambda _: str(tmp_path / "work"))
    monkeypatch.setattr(keyed_table, "MAX_PENDING_UPSERTS", 2)
    monkeypatch.setattr(day_log, "PARTS_PER_FOLD", 1)

    def write_input_batch(batch_index):
        for name, schema in TABLES.items():
            path = Path(table_path(tmp_path, name))
            if name in STREAMING_INPUTS:
                rows = read_table(awkward_dir, name)
                random.Random(1).shuffle(rows)
                path.mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(rows[batch_index::MICRO_BATCH_COUNT], schema),
                    path / f"{batch_index}.parquet",
                )
            elif not path.exists():
                path.symlink_to(table_path(awkward_dir, name))

    def run(query):
        for batch_index in range(MICRO_BATCH_COUNT):
            write_input_batch(batch_index)
            result = crashing(lambda: query(spark, str(tmp_path)))
        return result

    return run


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that publishes messages to the topic ``<tmp_path>/topic``."""
    topic = create_topic(spark, tmp_path / "topic")
    batch_ids = count()
    return lambda *messages: topic.publish(
        make_df(spark, list(messages), MESSAGE), str(next(batch_ids))
    )


def make_constant_model(spark, prediction, **categories):
    vocabulary = Vocabulary.learn(make_df(spark, [flight(**categories)], FLIGHT))
    return DelayModel(Tree({"T": Node(node_class=prediction)}), vocabulary)


@pytest.fixture
def listed(monkeypatch):
    """Record the path of every directory listed through ``Location.children``."""
    paths, original_children = [], Location.children
    monkeypatch.setattr(
        Location,
        "children",
        lambda location: paths.append(location.path) or original_children(location),
    )
    return paths


@pytest.fixture
def evaluated(spark, monkeypatch):
    """Record the DataFrame on each use of ``count``, ``isEmpty``, ``collect`` or ``write``."""
    evaluated_dfs, df_class = [], type(spark.range(0))

    def record_calls(action):
        return lambda df: evaluated_dfs.append(df) or action(df)

    for name in ("count", "isEmpty", "collect"):
        monkeypatch.setattr(df_class, name, record_calls(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(record_calls(df_class.write.fget)))
    return evaluated_dfs


def corrupt_day_partitions(log_dir, day_offsets):
    """Corrupt the partitions at the given day offsets from ``NOON`` so reads fail. Return their paths."""
    partition_dirs = [
        log_dir / str(int(NOON.timestamp()) // SECONDS_PER_DAY + offset)
        for offset in day_offsets
    ]
    for partition_dir in partition_dirs:
        assert partition_dir.exists()
        for part_file in partition_dir.rglob("part-*"):
            part_file.write_text("deliberately corrupted for the test")
    return tuple(map(str, partition_dirs))


@pytest.mark.parametrize("query", STREAM_QUERIES_WITH_SQL)
def test_batching_and_crashes_do_not_change_result(rough_run, awkward_dir, query):
    assert_matches_sql(rough_run(query), awkward_dir, get_reference_sql(query))


def test_deduplication_forwards_each_payload_once(rough_run, awkward_dir):
    payloads_by_id = {
        row["msg_id"]: row["payload"]
        for row in read_table(awkward_dir, "flight_messages")
    }
    forwarded_rows = rough_run(streams.stream_drop_resends).collect()
    assert sorted(row.payload for row in forwarded_rows) == sorted(
        set(payloads_by_id.values()) - {None}
    )
    assert all(payloads_by_id[row.msg_id] == row.payload for row in forwarded_rows)


def test_stream_scores_equal_batch_scores(spark, awkward_dir):
    model = tune(table(spark, awkward_dir, "train_flights")).model
    batch_scored_df = model.score(
        decode_messages(table(spark, awkward_dir, "flight_messages"), FLIGHT)
    )
    expected_df = batch_scored_df.dropna(subset="pred_dtree").select(*SCORED.names)
    assert expected_df.where("flight_id = '' OR flight_id IS NULL").count() > 0
    assert_same_rows(streams.stream_score_flights(spark, awkward_dir), expected_df)

    sorted_rows = (
        batch_scored_df.dropna(subset="pred_dtree")
        .sort("sent_at", "msg_id")
        .select(*SCORED.names)
        .collect()
    )
    latest_by_flight_id = {row.flight_id: row for row in sorted_rows if row.flight_id}
    assert_same_rows(
        streams.stream_serve_trained_model(spark, awkward_dir),
        list(latest_by_flight_id.values()),
    )


@pytest.mark.parametrize(
    ("sound", "unsound", "passes"),
    [
        ([], [], 1),
        ([scored(), scored()], [], 2),
        # The truncated payload is synthetic test data.
        (
            [scored()],
            [None, "", '{"_id": ', scored(flight_id=None), scored(flight_id="")],
            3,
        ),
        ([], [None, None], 3),
    ],
)
def test_batch_is_evaluated_once_for_counts_and_once_per_output(
    spark, tmp_path, evaluated, sound, unsound, passes
):
    sound, unsound = (
        [message(1, payload) for payload in payloads] for payloads in (sound, unsound)
    )
    dead_letters = DeadLetters(spark, tmp_path)
    topic = create_topic(spark, tmp_path / "out")
    dead_letters.diverting(topic.publish)(
        MicroBatch(
            validate_scored_messages(make_df(spark, sound + unsound, MESSAGE)),
            0,
            "batch",
        )
    )
    assert len(evaluated) == passes
    assert (tmp_path / "out/batch").exists() == bool(sound or unsound)
    assert (tmp_path / "dead_letters/batch").exists() == bool(unsound)
    assert topic.read().count() == len(sound)
    assert_same_rows(
        dead_letters.read().drop("reason"), make_df(spark, unsound, MESSAGE)
    )


def test_every_message_is_accepted_or_dead_lettered(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "scratch_folder", lambda _: str(tmp_path))
    streams.stream_screen_messages(spark, awkward_dir)
    dead_letters_df = DeadLetters(spark, tmp_path).read()
    assert dead_letters_df.select("reason").distinct().count() == 5
    combined_df = read_topics(spark, tmp_path / "accepted").union(
        dead_letters_df.drop("reason")
    )
    assert_same_rows(combined_df, table(spark, awkward_dir, "flight_messages"))


@pytest.mark.parametrize(
    ("use", "expected"),
    [
        (scorers.newest_model, [(1, 1, 0.0), (2, 2, 1.0)]),
        (scorers.saved_model, [(1, None, 0.0), (2, None, 0.0)]),
    ],
)
def test_running_scorer_loads_new_models_only_when_configured(
    spark, tmp_path, send, caplog, use, expected
):
    caplog.set_level("INFO", "offblock")
    store = ModelStore(spark, tmp_path / "model")
    store.save(make_constant_model(spark, 0.0))
    scorer = use(spark, tmp_path / "model")
    stream = serving.start_scoring(
        spark, scorer, tmp_path / "topic", tmp_path / "out", tmp_path, FAST_TRIGGER
    )
    try:
        send(message(1, flight()), message(9, "heartbeat"))
        stream.processAllAvailable()
        store.save(make_constant_model(spark, 1.0))
        send(message(2, flight()))
        stream.processAllAvailable()
    finally:
        stream.stop()
    published_df = decode_messages(
        read_topics(spark, tmp_path / "out"), SCORED_BY_VERSION
    )
    assert_same_rows(
        published_df.select("msg_id", "model_version", "pred_dtree"), expected
    )
    assert "has 2 messages" in caplog.text


def test_replayed_batch_uses_original_model_version(spark, tmp_path, send, crashing):
    store = ModelStore(spark, tmp_path / "model")
    output_path = tmp_path / "out"
    store.save(make_constant_model(spark, 0.0))
    send(message(1, flight()), message(2, flight(carrier="UA")))

    def run_scoring():
        scorer = scorers.newest_model(spark, tmp_path / "model")
        serving.start_scoring(
            spark, scorer, tmp_path / "topic", output_path, tmp_path, CATCH_UP
        ).awaitTermination()

    crashing(
        run_scoring,
        after_crash=lambda: store.save(make_constant_model(spark, 1.0, carrier="UA")),
    )
    assert [row.msg_id for row in read_topics(spark, output_path).collect()] == [1]
    assert [row.msg_id for row in DeadLetters(spark, tmp_path).read().collect()] == [2]


def test_serving_pipeline_writes_table_and_reports_until_a_stream_stops(
    spark, tmp_path, send
):
    ModelStore(spark, tmp_path / "model").save(make_constant_model(spark, 1.0))
    send(
        message(1, flight(depdelay=None)), message(2, flight(depdelay=55.0), seconds=9)
    )
    paths = [tmp_path / name for name in ("topic", "scored", "table", "flow")]

    def report_has_one_correct_prediction():
        versions = sorted(tmp_path.glob("flow/reports/v*"))
        return versions and pq.read_table(versions[-1] / "confusion")[
            "correct"
        ].to_pylist() == [1]

    with ThreadPoolExecutor() as pool:
        serving_future = pool.submit(
            serving.serve,
            spark,
            scorers.saved_model(spark, tmp_path / "model"),
            *paths,
            FAST_TRIGGER,
            0,
        )
        deadline = monotonic() + 120
        while not (
            serving_future.done()
            or report_has_one_correct_prediction()
            or monotonic() > deadline
        ):
            sleep(0.2)
        reported_while_running = report_has_one_correct_prediction()
        spark.streams.active[0].stop()
        serving_future.result()
    assert reported_while_running and not spark.streams.active
    assert_same_rows(
        read_scored(spark, tmp_path / "table"),
        [scored(label=1.0, pred_dtree=1.0).values()],
    )


def test_late_arriving_message_merges_two_episodes(spark, tmp_path, send):
    def compute_episode_sizes():
        monitors.start_episodes(
            spark, tmp_path / "topic", tmp_path, CATCH_UP
        ).awaitTermination()
        return [
            row.n_messages
            for row in monitors.read_episodes(spark, tmp_path)
            .sort("first_at")
            .collect()
        ]

    delayed_flight = flight(depdelay=40.0)
    send(
        message(1, delayed_flight),
        message(2, delayed_flight, seconds=7200),
        message(3, delayed_flight, seconds=10800.000001),
    )
    assert compute_episode_sizes() == [1, 1, 1]
    send(message(4, delayed_flight, seconds=3600))
    assert compute_episode_sizes() == [3, 1]


def test_correction_updates_carrier_and_confusion_matrix_cell(spark, tmp_path, send):
    def compute_confusion_counts():
        confusion.start_confusion(
            spark, tmp_path / "topic", tmp_path, CATCH_UP
        ).awaitTermination()
        return list(map(tuple, confusion.read_confusion(spark, tmp_path).collect()))

    send(message(1, scored(carrier="dl", label=None), seconds=5))
    assert compute_confusion_counts() == [("dl", 1, 0, 0, 0, 0, 1, None)]
    send(message(2, scored(label=1.0), seconds=9))
    assert compute_confusion_counts() == [("DL", 1, 0, 1, 0, 0, 0, 0.0)]
    send(message(3, scored(label=0.0), seconds=7))
    assert compute_confusion_counts() == [("DL", 1, 0, 1, 0, 0, 0, 0.0)]


def test_outcome_matches_late_arriving_forecast(spark, tmp_path, send):
    lead_times = [-0.000001, 0, 86400, 86400.000001]
    for batch in (
        [
            message(msg_id, scored(), lead_time)
            for msg_id, lead_time in enumerate(lead_times)
        ],
        [message(9, scored(label=None))],
    ):
        send(*batch)
        outcomes.start_matching(
            spark, tmp_path / "topic", tmp_path, CATCH_UP
        ).awaitTermination()
    assert sorted(
        row.lead_seconds for row in outcomes.read_pairs(spark, tmp_path).collect()
    ) == [0, 86400]


def test_outcome_matching_reads_only_same_and_adjacent_day_partitions(
    spark, tmp_path, send, listed
):
    for day in range(10):
        send(
            message(day, scored(flight_id=str(day), label=None), day * SECONDS_PER_DAY)
        )
    outcomes.start_matching(
        spark, tmp_path / "topic", tmp_path, ONE_FILE_PER_TRIGGER
    ).awaitTermination()
    corrupted_dirs = corrupt_day_partitions(tmp_path / "log", range(2, 8))
    send(
        message(20, scored(flight_id="0"), 60),
        message(21, scored(flight_id="9"), 9 * SECONDS_PER_DAY + 5),
    )
    listed.clear()
    outcomes.start_matching(
        spark, tmp_path / "topic", tmp_path, CATCH_UP
    ).awaitTermination()
    assert not [
        path
        for path in listed
        if path.startswith(corrupted_dirs) or path.endswith(("/log", "/pairs"))
    ]
    pairs_df = outcomes.read_pairs(spark, tmp_path).select("flight_id", "lead_seconds")
    assert_same_rows(pairs_df, [("0", 60.0), ("9", 5.0)])


def test_confusion_update_reads_only_affected_day_partitions(
    spark, tmp_path, send, listed
):
    keys = [f"DL_{(NOON + timedelta(days=day)).date()}_BOS_LGA_1" for day in range(8)]
    for day, key in enumerate(keys):
        send(message(day, scored(flight_id=key, label=None), day * SECONDS_PER_DAY))
    send(message(10, "heartbeat"))
    confusion.start_confusion(
        spark, tmp_path / "topic", tmp_path, ONE_FILE_PER_TRIGGER
    ).awaitTermination()
    corrupted_dirs = corrupt_day_partitions(tmp_path / "flights", range(1, 7))
    send(
        message(20, scored(flight_id=keys[0]), 60),
        message(21, scored(flight_id=keys[7], label=1.0), 8 * SECONDS_PER_DAY),
    )
    listed.clear()
    confusion.start_confusion(
        spark, tmp_path / "topic", tmp_path, CATCH_UP
    ).awaitTermination()
    assert not [
        path
        for path in listed
        if path.startswith(corrupted_dirs) or path.endswith(("/flights", "/counts"))
    ]
    assert confusion.read_confusion(spark, tmp_path).collect() == [
        ("DL", 8, 0, 1, 0, 1, 6, 0.5)
    ]


def test_time_range_and_latest_report_reads_prune_other_partitions(
    spark, tmp_path, send
):
    for time_offsets in (
        [
            0,
            SECONDS_PER_DAY - 1,
            SECONDS_PER_DAY,
            SECONDS_PER_DAY + 2,
            SECONDS_PER_DAY + 4,
            5 * SECONDS_PER_DAY - 1,
            5 * SECONDS_PER_DAY,
        ],
        [SECONDS_PER_DAY + 1.5, 3 * SECONDS_PER_DAY],
    ):
        send(*(message(int(seconds), scored(), seconds) for seconds in time_offsets))
        monitors.start_reporting(
            spark, tmp_path / "topic", tmp_path, CATCH_UP
        ).awaitTermination()
    corrupt_day_partitions(tmp_path / "reports", [0, 3])

    def get_batch_sizes(reports_df):
        rows = collect_dicts(reports_df)
        assert rows == sorted(rows, key=lambda row: (row["batch_start"], row["report"]))
        class_rows = [row for row in rows if row["report"] == "class"]
        return [
            ((row["batch_start"] - NOON).total_seconds(), row["countp"])
            for row in class_rows
        ]

    since, until = (
        NOON + timedelta(seconds=seconds)
        for seconds in (SECONDS_PER_DAY, SECONDS_PER_DAY + 4)
    )
    assert get_batch_sizes(
        monitors.read_reports(spark, tmp_path, since, until.replace(tzinfo=None))
    ) == [(SECONDS_PER_DAY, 2), (SECONDS_PER_DAY + 2, 1)]
    assert get_batch_sizes(monitors.read_latest_reports(spark, tmp_path)) == [
        (5 * SECONDS_PER_DAY, 1)
    ]


@pytest.mark.parametrize("chosen", [None, "HDFSBacked"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tmp_path, send, chosen
):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        session.conf.set(
            conf_key,
            f"org.apache.spark.sql.execution.streaming.state.{chosen}StateStoreProvider",
        )
    send(message(1, flight()))
    relays.start_deduplicating(
        session, tmp_path / "topic", tmp_path / "out", tmp_path, CATCH_UP
    ).awaitTermination()
    assert (
        f"{chosen or 'RocksDB'}StateStoreProvider"
        in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert "RocksDB" not in session.conf.get(conf_key)


def test_later_csv_lines_and_files_override_earlier_ones(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    flights_path = tmp_path / "table"

    def ingest_and_read_delays(filename, mtime, *records):
        lines = [
            CSV_HEADER,
            *(
                csv_line(ontime(fl_num=flight_number, dep_delay_new=delay))
                for flight_number, delay in records
            ),
        ]
        os.utime(write_lines(exports_dir / filename, lines), (mtime, mtime))
        ingest.start_ingesting(
            spark, exports_dir, flights_path, tmp_path, CATCH_UP
        ).awaitTermination()
        return [
            row.depdelay
            for row in ingest.flight_table(spark, flights_path)
            .read()
            .sort("flight_id")
            .collect()
        ]

    assert ingest_and_read_delays(
        "z.csv", 1_700_000_000, (1, 9.0), (1, 30.0), (1, 5.0)
    ) == [5.0]
    assert ingest_and_read_delays("a.csv", 1_700_000_060, (1, 2.0), (1, None)) == [2.0]
    assert ingest_and_read_delays(
        "years_older.csv", 1_600_000_000, (1, 77.0), (2, 8.0)
    ) == [2.0, 8.0]
