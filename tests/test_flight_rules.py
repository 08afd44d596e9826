"""Edge-case tests for the business rules shared by all jobs."""

import math

import pytest
from pyspark.errors import PySparkException

from offblock.functions.flights import departure_hour
from offblock.functions.literals import sql_literal
from offblock.ml.sampling import with_label
from offblock.operators import delay_reports, lookups, prediction_reports
from offblock.operators.cleaning import Scope, add_key, to_flights
from offblock.operators.quality import count_code_variants
from offblock.schemas import CLEAN, FLIGHT, ONTIME, SCORED
from offblock.sources.catalog import table
from tests.building import collect_dicts, flight, make_df, ontime, scored
from tests.comparing import assert_same_rows


def test_departure_hour_rounds_up_from_fifty_minutes(spark):
    expected_hours = {
        49: 0,
        50: 1,
        1249: 12,
        1250: 13,
        2349: 23,
        2350: 24,
        -50: 0,
        -51: -1,
        2**31 - 1: 21474836,
    }
    records = make_df(
        spark, [ontime(crs_dep_time=hhmm) for hhmm in expected_hours], ONTIME
    )
    assert (
        dict(records.select("crs_dep_time", departure_hour("crs_dep_time")).collect())
        == expected_hours
    )


def test_converts_ontime_record_to_flight(spark):
    assert collect_dicts(to_flights(make_df(spark, [ontime()], ONTIME))) == [flight()]


def test_jfk_is_excluded_unless_in_scope(spark):
    records = make_df(spark, [ontime(origin="JFK")], ONTIME)
    assert to_flights(records).count() == 0
    assert to_flights(records, Scope(airports=["JFK", "LGA"])).count() == 1


def test_missing_key_fields_are_rendered_as_null_string(spark):
    keyed = add_key(make_df(spark, [{"carrier": "AA", "origin": ""}], CLEAN))
    assert keyed.first().flight_id == "AA_null__null_null"


def test_assigns_labels_and_flags_invalid_delays(spark):
    expected = [
        (-0.0, 0.0, False),
        (39.9, 0.0, False),
        (40.0, 1.0, False),
        (math.inf, 1.0, False),
        (None, None, False),
        (-1.0, None, True),
        (math.nan, None, True),
    ]
    flights = make_df(spark, [flight(depdelay=delay) for delay, *_ in expected], FLIGHT)
    assert_same_rows(
        with_label(flights).select("depdelay", "label", "bad_delay"), expected
    )


@pytest.mark.parametrize("delay", [-1.0, math.nan])
def test_strict_labelling_rejects_invalid_delay_but_allows_null(spark, delay):
    assert (
        with_label(make_df(spark, [flight(depdelay=None)], FLIGHT), strict=True)
        .first()
        .label
        is None
    )
    with pytest.raises(PySparkException, match="fits no class"):
        with_label(
            make_df(spark, [flight(depdelay=delay)], FLIGHT), strict=True
        ).collect()


def test_exactly_forty_minutes_is_delayed_but_not_a_long_delay(spark):
    flights = make_df(
        spark, [flight(depdelay=delay) for delay in (39.0, 40.0, 41.0)], FLIGHT
    )
    assert delay_reports.rank_origins(flights).first().n == 1
    assert (
        delay_reports.delay_reports(flights).where("report = 'carrier'").first().n == 2
    )


def test_confusion_metrics_use_on_time_as_positive_class(spark):
    pairs = [(0, 0)] * 4 + [(1, 1)] * 3 + [(0, 1)] * 2 + [(1, 0)] + [(1, None)] * 10
    df = make_df(
        spark,
        [scored(pred_dtree=predicted, label=actual) for predicted, actual in pairs],
        SCORED,
    )
    metrics = prediction_reports.confusion_metrics(df).first()
    assert (metrics.truep, metrics.truen, metrics.falsep, metrics.falsen) == (
        0.2,
        0.15,
        0.1,
        0.05,
    )


def test_reports_are_sorted(spark, awkward_dir):
    flights = table(spark, awkward_dir, "train_flights")
    predictions = table(spark, awkward_dir, "scored_flights")
    means = [
        row.avgdelay
        for row in delay_reports.average_by_weekday(flights)
        .dropna(subset="avgdelay")
        .collect()
    ]
    counts = [row.n for row in delay_reports.rank_origins(flights).collect()]
    assert means == sorted(means, reverse=True) and counts == sorted(
        counts, reverse=True
    )
    for reports in (
        delay_reports.delay_reports(flights),
        prediction_reports.prediction_reports(predictions),
    ):
        routes = [
            (row.origin, row.dest)
            for row in reports.collect()
            if None not in (row.origin, row.dest)
        ]
        assert len(routes) > 10 and routes == sorted(routes)


def test_route_lookup_treats_wildcards_as_literals(spark):
    df = make_df(
        spark,
        [scored(flight_id=key, pred_dtree=1.0) for key in ("SFO_DEN", "S%_D_N")],
        SCORED,
    )
    assert [
        row.flight_id for row in lookups.late_by_route(df, "S%", "D_N").collect()
    ] == ["S%_D_N"]


def test_lowercasing_is_unicode_aware(spark):
    codes = ["İST", "ΟΔΟΣ", "ÅTL", "IAH"]
    variants = count_code_variants(
        make_df(spark, [{"origin": code} for code in codes], ONTIME)
    )
    assert {row.code for row in variants.collect()} == {code.lower() for code in codes}


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "ATL ",
        "O'Hare\\",
        "${x}",
        "Å\n\U0001f6eb",
        0.1,
        -1e-320,
        1e300,
        -math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(sql_literal, values)).first()) == values
