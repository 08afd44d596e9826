"""Tests for each query's most error-prone edge cases, with hand-computed expected results."""

from datetime import date
from math import inf, nan

import pytest

from offblock.queries import (
    delays,
    features,
    models,
    predictions,
    quality,
    streams,
    tables,
)
from tests.building import NOON, flight, message, ontime, scored, write_tables
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **rows: query(spark, write_tables(tmp_path, **rows))


def seconds_after_noon(column):
    return f"unix_seconds({column}) - {int(NOON.timestamp())}"


def test_threshold_is_inclusive_and_balancing_fraction_is_capped_at_one(run):
    train_rows = [
        flight(depdelay=delay) for delay in (15.0, 30.0, 39.9, 60.0, -1.0, nan, None)
    ]
    expected = [
        (15, 4, 0, 1.0, None),
        (30, 3, 1, 0.75, 1.0),
        (40, 1, 3, 0.25, 1 / 3),
        (60, 1, 3, 0.25, 1 / 3),
    ]
    assert_same_rows(
        run(delays.delay_threshold_sweep, train_flights=train_rows),
        [*expected, (120, 0, 4, 0.0, 0.0)],
    )


def test_rollup_distinguishes_null_keys_from_subtotals(run):
    records = [
        ontime(dep_delay_new=40.0),
        ontime(dep_delay_new=10.0),
        ontime(origin=None, dep_delay_new=inf),
    ]
    expected = [
        ("all", None, None, None, 3, 2, 1, 0.5, 25.0),
        ("carrier", "DL", None, None, 3, 2, 1, 0.5, 25.0),
        ("origin", "DL", "BOS", None, 2, 2, 1, 0.5, 25.0),
        ("origin", "DL", None, None, 1, 0, 0, None, None),
        ("route", "DL", "BOS", "LGA", 2, 2, 1, 0.5, 25.0),
        ("route", "DL", None, "LGA", 1, 0, 0, None, None),
    ]
    assert_same_rows(run(delays.delay_rate_rollup, ontime_records=records), expected)


def test_routes_outside_top_20_are_excluded_but_count_toward_carrier_total(run):
    records = [
        ontime(dest=f"{i:02d}", dep_delay_new=40.0) for i in [*range(21), 20]
    ] + [ontime(dest="00")]
    result_df = run(delays.worst_routes_per_carrier, ontime_records=records).select(
        "place", "dest", "carrier_share"
    )
    assert_same_rows(
        result_df,
        [(1, "20", 2 / 22), *((i + 1, f"{i:02d}", 1 / 22) for i in range(1, 20))],
    )


def test_date_gaps_do_not_extend_seven_day_window(run):
    records = [
        ontime(fl_date=date(2024, 6, day), dep_delay_new=90.0 * (day == 1))
        for day in (1, 2, 8, 9, 17)
    ]
    result_df = run(delays.daily_delay_trend, ontime_records=records)
    expected = [(1, 0, None), (2, 1, 1.0), (8, 2, 0.5), (9, 2, 0.0), (17, 0, None)]
    assert_same_rows(
        result_df.selectExpr("day(fl_date)", "prior_flights", "prior_rate"), expected
    )


def test_knock_on_delays_deduplicates_and_links_only_consecutive_legs(run):
    records = [
        ontime(crs_dep_time=600, origin="BOS", dest="LGA", arr_delay_new=10.0),
        ontime(crs_dep_time=600, origin="BOS", dest="LGA", arr_delay_new=40.0),
        ontime(crs_dep_time=900, origin="LGA", dest="ATL", dep_delay_new=55.0),
        ontime(crs_dep_time=1200, origin="MIA", dest="DEN"),
        ontime(crs_dep_time=1500, origin="ATL", dest="SFO"),
    ]
    assert_same_rows(
        run(delays.knock_on_delays, ontime_records=records),
        [("LGA", True, 1, 1, 40.0, 55.0)],
    )


def test_unseen_category_detection_is_per_column_and_case_sensitive(run):
    result_df = run(
        features.unseen_categories,
        train_flights=[flight(), {"carrier": "UA"}],
        test_flights=[
            flight(origin="LGA", carrier="UA"),
            flight(origin="LGA", dofw=None),
        ],
        flight_messages=[
            message(1, flight(carrier="dl", dofw="3")),
            message(2, '{"carrier":"cut off'),
        ],
    )
    assert_same_rows(
        result_df,
        [("test_flights", "origin", "LGA", 2), ("flight_messages", "carrier", "dl", 1)],
    )


def test_drift_compares_categorical_proportions_and_numeric_cdfs(run):
    def make_flights(*values):
        return [flight(carrier=str(value), dist=value, dofw=None) for value in values]

    result_df = run(
        features.feature_drift,
        train_flights=make_flights(1.0, 3.0),
        test_flights=make_flights(2.0, 3.0, 4.0, 4.0, nan),
    )
    expected = [
        ("carrier", 2, 5, 0.8),
        ("dist", 2, 4, 0.5),
        ("dofw", 0, 0, None),
        ("origin", 2, 5, 0.0),
    ]
    assert_same_rows(
        result_df.where("feature IN ('carrier', 'dist', 'dofw', 'origin')"), expected
    )


def test_baseline_falls_back_when_group_has_fewer_than_20_flights(run):
    train_rows = (
        [flight(depdelay=90.0)] * 5 + [flight()] * 15 + [flight(carrier="UA")] * 19
    )
    test_rows = [
        flight(),
        flight(carrier="UA"),
        flight(origin=None),
        flight(crsdephour=3),
    ]
    result_df = run(
        models.historical_rate_baseline,
        train_flights=train_rows,
        test_flights=test_rows,
    ).drop("flight_id", "label")
    fallback_rows = [
        (basis, 39, 5 / 39, 0.0) for basis in ("origin_hour", "hour", "all")
    ]
    assert_same_rows(
        result_df, [("carrier_origin_hour", 20, 0.25, 1.0), *fallback_rows]
    )


def test_computes_precision_and_recall_per_segment(run):
    outcomes = [
        ("AA", 1, 1),
        ("AA", 1, 0),
        ("AA", 0, 1),
        ("AA", 0, 1),
        ("AA", 0, 0),
        ("AA", None, 1),
        (None, 0, 0),
    ]
    scored_rows = [
        scored(flight_id=str(n), carrier=c, label=y, pred_dtree=p)
        for n, (c, y, p) in enumerate(outcomes)
    ]
    result_df = run(predictions.confusion_by_segment, scored_flights=scored_rows).where(
        "report = 'carrier'"
    )
    expected = [
        ("AA", 5, 1, 1, 2, 0.4, 1 / 3, 0.5),
        (None, 1, 0, 0, 0, 1.0, None, None),
    ]
    assert_same_rows(
        result_df.drop("report", "origin", "dest", "dofw", "crsdephour"), expected
    )


def test_cumulative_accuracy_is_weighted_by_flight_count(run):
    day_labels = [
        ("06-01", None),
        ("06-02", 1),
        ("06-03", 0),
        ("06-03", 0),
        ("06-03", 0),
        ("06-05", 2),
        ("06-31", 0),
    ]
    scored_rows = [
        scored(flight_id=f"DL_2024-{day}_{n}", label=label)
        for n, (day, label) in enumerate(day_labels)
    ]
    expected = [(1, 1, 0, None, None, None), (2, 1, 1, 0.0, 0.0, 0.0)]
    expected += [(3, 3, 3, 1.0, 1.0, 0.75), (5, 1, 0, None, None, 0.75)]
    result_df = run(predictions.daily_model_accuracy, scored_flights=scored_rows)
    assert_same_rows(
        result_df, [(date(2024, 6, day), *metrics) for day, *metrics in expected]
    )


def test_null_prediction_counts_max_delay_for_key_as_missed(run):
    flight_delays = [("1", 60.0), ("2", 50.0), ("2", 140.0), ("2", inf), ("3", 39.0)]
    predicted = {"1": 1.0, "2": None, "3": 0.0, "01": 0.0}
    result_df = run(
        predictions.missed_delay_minutes,
        ontime_records=[
            ontime(fl_num=flight_number, dep_delay_new=delay)
            for flight_number, delay in flight_delays
        ],
        scored_flights=[
            scored(flight_id=f"DL_2024-06-02_BOS_LGA_{n}", pred_dtree=predicted[n])
            for n in predicted
        ],
    )
    assert_same_rows(result_df, [("BOS", 4, 3, 60.0, 140.0, 0.3)])


def test_profile_treats_nan_as_missing_and_signed_zeros_as_equal(run):
    records = [ontime(distance=miles) for miles in (0.0, -0.0, nan)]
    records += [ontime(distance=None, dest=None), ontime(dest="")]
    result_df = run(quality.ontime_column_profile, ontime_records=records).where(
        "field IN ('distance', 'dest')"
    )
    assert_same_rows(
        result_df,
        [("distance", 5, 2, 1, 2, 0.0, 184.0), ("dest", 5, 1, 0, 2, None, None)],
    )


def test_consistency_rules_handle_boundary_values(run):
    records = [
        ontime(
            carrier="sound",
            crs_dep_time=2400,
            crs_arr_time=59,
            distance=nan,
            dest="bos",
            day_of_week=None,
        ),
        ontime(
            crs_dep_time=2401,
            crs_arr_time=1260,
            dep_delay_new=-1.0,
            arr_delay_new=-1.0,
            day_of_week=1,
        ),
        ontime(crs_arr_time=60, distance=0.0, dest="BOS", day_of_month=3),
    ]
    expected = [("sound", 1, 0, 0, 0, 0, 0, 0), ("DL", 2, 1, 1, 2, 1, 1, 1)]
    assert_same_rows(
        run(quality.ontime_consistency_check, ontime_records=records), expected
    )


def test_version_count_uses_null_safe_and_nan_safe_equality(run):
    records = [ontime(dep_delay_new=delay) for delay in (nan, nan, None, None, 7.0)] + [
        ontime(fl_num="01213")
    ]
    expected = [("DL_2024-06-02_BOS_LGA_1213", 5, 3, 7.0, 7.0)]
    assert_same_rows(
        run(quality.conflicting_flight_keys, ontime_records=records), expected
    )


@pytest.mark.parametrize("copies", [2, 6], ids=["ordinary", "crowded"])
def test_concatenated_key_collisions_count_as_versions_of_same_key(
    run, tight_limits, copies
):
    records = [
        ontime(origin="BOS_X", dest="LGA"),
        ontime(origin="BOS", dest="X_LGA"),
        ontime(dest="_", fl_num=""),
        ontime(dest="", fl_num="_"),
        ontime(carrier="", dep_delay_new=None),
        ontime(carrier=None),
        ontime(fl_date=None),
    ]
    expected = [
        ("DL_2024-06-02_BOS_X_LGA_1213", 2 * copies, 2, 0.0, 0.0),
        ("DL_2024-06-02_BOS___", 2 * copies, 2, 0.0, 0.0),
        ("_2024-06-02_BOS_LGA_1213", copies, 1, None, None),
    ]
    assert_same_rows(
        run(
            quality.conflicting_flight_keys,
            ontime_records=[*records * copies, ontime()],
        ),
        expected,
    )


def test_key_audit_reports_first_failed_check(run):
    expected_failures = {
        "UA_2024-13-02_BOS_LGA_": "shape",
        "DL_2024-06-02_BOS_LGA_1_2": "shape",
        "UA_2024-6-2_BOS_LGA_1": "date",
        "dl_2024-06-02_LGA_BOS_1": "carrier",
        "DL_2024-06-03_LGA_BOS_1": "origin",
        "DL_2024-06-03_BOS_JFK_1": "dest",
        "DL_2024-06-03_BOS_LGA_1": "weekday",
    }
    scored_rows = [scored(), *(scored(flight_id=key) for key in expected_failures)]
    assert_same_rows(
        run(quality.stored_key_audit, scored_flights=scored_rows),
        list(expected_failures.items()),
    )


def test_reverting_to_earlier_values_creates_new_version(run):
    events = [(9, None, 0), (8, None, 10), (1, 1.0, 20), (2, None, 20)]
    messages = [
        message(message_id, scored(label=label), seconds)
        for message_id, label, seconds in events
    ]
    result_df = run(tables.prediction_history, scored_messages=messages)
    versions_df = result_df.selectExpr(
        "version",
        "label",
        *map(seconds_after_noon, ["valid_from", "valid_to"]),
        "n_messages",
    )
    assert_same_rows(
        versions_df, [(1, None, 0, 20, 2), (2, 1.0, 20, 20, 1), (3, None, 20, None, 1)]
    )


def test_node_report_counts_flights_along_decision_path_and_stops_at_missing_child(run):
    nodes = [{"node_path": path, "node_class": 1.0} for path in ("TL", "TRL")]
    nodes.append(
        {"node_path": "T", "feature": "dist", "threshold": 184.0, "node_class": 0.0}
    )
    test_rows = [
        flight(depdelay=40.0),
        flight(),
        flight(),
        flight(dist=185.0),
        flight(depdelay=None),
    ]
    expected = [
        ("T", 0.0, 4, 1, 0.75),
        ("TL", 1.0, 3, 1, 1 / 3),
        ("TRL", 1.0, 0, 0, None),
    ]
    assert_same_rows(
        run(models.saved_tree_node_report, tree_nodes=nodes, test_flights=test_rows),
        expected,
    )


def test_window_start_is_inclusive_and_end_is_exclusive(run):
    messages = [
        message(1, flight(depdelay=40.0)),
        message(2, flight(), 3599),
        message(3, flight(depdelay=-5.0)),
    ]
    result_df = run(streams.stream_origin_delay_windows, flight_messages=messages)
    expected = [(start, 1, 1, 40.0) for start in (-2700, -1800, -900)]
    expected += [(start, 1, 0, 0.0) for start in (900, 1800, 2700)]
    windows_df = result_df.selectExpr(
        seconds_after_noon("window_start"), "n_messages", "n_delayed", "avgdelay"
    )
    assert_same_rows(windows_df, [*expected, (0, 2, 1, 20.0)])
