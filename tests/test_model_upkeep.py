"""Tests for model promotion and export, and for rescoring stored flights and reconciling them with the archive."""

import math

import pytest
from pyspark.ml import PipelineModel

from offblock.jobs.modelling import export_model, promote_if_better
from offblock.jobs.tables import rescore
from offblock.ml.model import ModelStore, load_model
from offblock.queries import models, tables
from offblock.schemas import FLIGHT
from offblock.sources.catalog import table, table_path
from offblock.sources.keyed_table import read_scored
from tests.building import (
    collect_dicts,
    flight,
    make_df,
    message,
    ontime,
    read_table,
    scored,
    write_tables,
)
from tests.by_hand import label_of, mean_recall, filter_scorable
from tests.comparing import assert_same_rows


def make_decision_stump(feature, threshold):
    """Return the nodes of a single-split tree that predicts a delay when the feature exceeds the threshold."""
    root = {
        "node_path": "T",
        "feature": feature,
        "threshold": threshold,
        "node_class": 0.0,
    }
    return [root, {"node_path": "TR", "node_class": 1.0}]


@pytest.mark.parametrize(("serving_hour", "promoted"), [(23.0, True), (12.0, False)])
def test_promotes_candidate_only_if_strictly_better_on_latest_labels(
    spark, tmp_path, serving_hour, promoted
):
    train_rows = [
        flight(flight_id=str(n), crsdephour=hour, depdelay=5.0 * hour)
        for n, hour in enumerate([6, 20] * 40)
    ]
    messages = [
        message(1, flight(flight_id="late", crsdephour=20, depdelay=0.0)),
        message(2, flight(flight_id="late", crsdephour=20, depdelay=40.0)),
        message(3, flight(flight_id="late", crsdephour=20, depdelay=None), seconds=9),
        message(4, flight(flight_id="early", crsdephour=6)),
        message(5, flight(flight_id="corrected to unknown")),
        message(6, flight(flight_id="corrected to unknown", carrier="ZZ")),
        message(7, flight(flight_id="")),
    ]
    data_dir = write_tables(
        tmp_path,
        train_flights=train_rows,
        flight_messages=messages,
        tree_nodes=make_decision_stump("crsdephour", serving_hour),
    )
    input_paths = (
        table_path(data_dir, name)
        for name in ("train_flights", "flight_messages", "tree_nodes")
    )
    result = promote_if_better(spark, *input_paths, tmp_path / "model")
    assert_same_rows(
        result,
        [
            ("late", 1.0, 1.0 - promoted, 1.0, promoted),
            ("early", 0.0, 0.0, 0.0, promoted),
        ],
    )

    best_model, candidate = (
        ModelStore(spark, tmp_path / name).load()
        for name in ("model", "model/candidates")
    )
    assert (best_model == candidate) == promoted
    assert (
        best_model.score(make_df(spark, [flight(crsdephour=20)], FLIGHT))
        .first()
        .pred_dtree
        == 1
    )
    accuracy = dict(
        ModelStore(spark, tmp_path / "model")
        .report("contest")
        .select("model", "ratio_correct")
        .collect()
    )
    assert accuracy == {"candidate": 1.0, "serving": 0.5 if promoted else 1.0}


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_exported_model_matches_original_predictions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = models.export_portable_model(spark, data_dir).collect()
    expected = filter_scorable(
        read_table(data_dir, "test_flights"), read_table(data_dir, "train_flights")
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(row["flight_id"], label_of(row)) for row in expected],
    )
    assert all(row.prediction == row.reloaded_prediction for row in rows)
    assert data != "small_dir" or mean_recall([row[1:3] for row in rows]) >= 0.58


def test_irregular_supplied_tree_can_be_exported_repeatedly(
    spark, awkward_dir, tmp_path
):
    nodes = table_path(awkward_dir, "tree_nodes")
    *_, latest_path = (export_model(spark, nodes, tmp_path) for _ in range(2))
    predictions = (
        load_model(spark, nodes)
        .score(table(spark, awkward_dir, "test_flights"))
        .dropna(subset="pred_dtree")
    )
    pairs = (
        PipelineModel.load(latest_path)
        .transform(predictions)
        .select("pred_dtree", "prediction")
        .distinct()
    )
    assert latest_path.endswith("v00000002") and sorted(pairs.collect()) == [
        (0, 0),
        (1, 1),
    ]


def test_promotion_on_empty_tables(spark, empty_dir):
    assert models.promote_better_model(spark, empty_dir).isEmpty()


def test_rescore_updates_only_predictions_and_is_idempotent(spark, tmp_path, caplog):
    caplog.set_level("INFO", "offblock")
    archive = [
        ontime(distance=miles)
        for miles in (900.0, 900.0, 200.0, 200.0, 50.0, 0.0, 0.0, 0.0)
    ]
    stored = [
        scored(flight_id="a"),
        scored(flight_id="b", origin="LGA", dest="BOS"),
        scored(flight_id="c", dofw=None),
    ]
    data_dir = write_tables(
        tmp_path,
        ontime_records=archive,
        scored_flights=stored,
        tree_nodes=make_decision_stump("dist", 100.0),
    )
    nodes, seed, records = (
        table_path(data_dir, name)
        for name in ("tree_nodes", "scored_flights", "ontime_records")
    )

    first_run = rescore(spark, nodes, seed, records, target=tmp_path / "table").drop(
        "label"
    )
    expected = [
        ("a", 200.0, True, 0.0, 1.0),
        ("b", None, False, 0.0, 0.0),
        ("c", 200.0, False, 0.0, 0.0),
    ]
    assert_same_rows(first_run, expected)
    rescore(spark, nodes, tmp_path / "table", records)
    assert all(
        f"'n_rescored': 1, 'n_changed': {n}, 'n_unscorable': 2" in caplog.text
        for n in (1, 0)
    )
    rescored = read_scored(spark, tmp_path / "table").sort("flight_id")
    assert collect_dicts(rescored) == [stored[0] | {"pred_dtree": 1}, *stored[1:]]


def test_reconcile_reports_missing_extra_and_mislabelled_flights(spark, tmp_path):
    def make_key(fl_num):
        return f"DL_2024-06-02_BOS_LGA_{fl_num}"

    delays = [
        ("1", 0.0),
        ("2", 0.0),
        ("2", 40.0),
        ("2", math.nan),
        ("3", 5.0),
        ("4", None),
        ("5", -1.0),
        ("6", 0.0),
    ]
    labels = {"1": 0.0, "2": 0.0, "03": None, "5": 1.0, "6": math.nan}
    data_dir = write_tables(
        tmp_path,
        ontime_records=[ontime(fl_num=n, dep_delay_new=delay) for n, delay in delays]
        + [ontime(carrier="NK")],
        scored_flights=[
            scored(flight_id=make_key(fl_num), label=label)
            for fl_num, label in labels.items()
        ],
    )
    expected = [
        (make_key(2), "label_differs", 3, 0.0, 1.0),
        (make_key(3), "not_stored", 1, None, 0.0),
        (make_key("03"), "not_in_archive", 0, None, None),
        (make_key(6), "label_differs", 1, math.nan, 0.0),
    ]
    assert_same_rows(tables.reconcile_stored_flights(spark, data_dir), expected)
