"""Check that query plans avoid unnecessary reads and run entirely in the JVM."""

import re

import pytest

from offblock.functions.flights import ONTIME_KEY
from offblock.queries import (
    cleaning,
    delays,
    lookups,
    models,
    predictions,
    quality,
    tables,
)
from offblock.schemas import ONTIME
from tests.comparing import plan_of


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (lookups.flights_from_origin, "EqualTo(origin,ATL)"),
        (lookups.late_from_origin, "EqualTo(pred_dtree,1.0)"),
        (lookups.late_for_carrier, "StringStartsWith(flight_id,AA)"),
        (lookups.late_by_prefix_and_weekday, "StringStartsWith(origin,A)"),
        (delays.daily_delay_trend, "GreaterThanOrEqual(dep_delay_new,0.0)"),
    ],
)
def test_filters_are_pushed_down(spark, tiny_dir, query, pushed):
    assert pushed in plan_of(query(spark, tiny_dir), "formatted")


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (predictions.stored_confusion_metrics, "label:double,pred_dtree:double"),
        (delays.avg_delay_by_weekday, "dofw:int,depdelay:double"),
        (lookups.distinct_origins, "origin:string"),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, query, columns):
    spark.catalog.clearCache()
    assert f"ReadSchema: struct<{columns}>" in plan_of(
        query(spark, tiny_dir), "formatted"
    )


@pytest.mark.parametrize(
    "query",
    [
        delays.explore_training_delays,
        predictions.stored_prediction_reports,
        predictions.confusion_by_segment,
    ],
)
def test_combined_reports_share_one_scan(spark, tiny_dir, query):
    assert plan_of(query(spark, tiny_dir)).count("FileScan") == 1


def test_scoring_needs_no_shuffle_join_or_udf(spark, tiny_dir):
    plan = plan_of(models.score_with_saved_tree(spark, tiny_dir))
    assert not any(operator in plan for operator in ("Exchange", "Join", "UDF"))


def test_filters_do_not_duplicate_parsing(spark, tiny_dir):
    filtered_df = tables.topic_snapshot(spark, tiny_dir).where(
        "origin = 'ATL' AND dofw = 1 AND label = 1"
    )
    assert plan_of(filtered_df).count("from_json(") == 1
    assert plan_of(cleaning.cleaning_funnel(spark, tiny_dir)).count("from_csv(") == 1


def test_top_routes_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert "row_number(), 20, Partial" in plan_of(
        delays.worst_routes_per_carrier(spark, tiny_dir)
    )


def test_key_conflict_check_shuffles_key_columns_once(spark, tiny_dir):
    plan = plan_of(quality.conflicting_flight_keys(spark, tiny_dir), "formatted")
    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.partition(") Window\n")[0]
    )
    assert set(shuffled_columns.split(", ")) == {
        *ONTIME.names,
        "flight_id",
        "key_columns",
    } - set(ONTIME_KEY)
