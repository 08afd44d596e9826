"""Check that skew-aware plans match the results of standard plans and distribute hot keys across tasks."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offblock.operators.network import _expand_frontier
from offblock.plans import crowds, joins
from offblock.plans.checkpoints import ensure_checkpoint_dir
from offblock.plans.crowds import HotKeyBuckets, num_shuffle_tasks
from offblock.plans.joins import SizedTable, lookup_join, salted_join
from offblock.plans.ordered import OrderedGroups
from tests.comparing import assert_same_rows, plan_of

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where keys 0 and 1 each have a third of the rows and other keys have one or two rows."""
    key_expr = "CASE id % 3 WHEN 2 THEN 2 + id DIV 5 ELSE id % 3 END AS key"
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id", key_expr, "hash(id) % 100 AS value"
    )


def test_hot_key_buckets_isolate_skewed_keys(skewed):
    assert not HotKeyBuckets.of(skewed, ["key"])
    regular_df, hot_df = HotKeyBuckets.of(skewed, ["key"], limit=50).separate(skewed)
    assert {row.key for row in hot_df.collect()} == {0, 1}
    assert regular_df.count() == ROW_COUNT / 3


def test_uniform_buckets_are_not_flagged_as_hot(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BUCKETS", 16)
    assert not HotKeyBuckets.of(spark.range(ROW_COUNT), ["id"], limit=5)


def test_window_functions_span_hot_key_subpartitions(skewed, tight_limits):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    ordered_window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "*",
        F.lag(F.struct("value")).over(ordered_window),
        F.sum("value").over(ordered_window),
        F.sum("value").over(Window.partitionBy("key")),
    )
    result = groups.with_previous("before", "value").with_sums(sum=F.col("value")).rows
    assert_same_rows(result, expected)
    assert "windowspecdefinition(key, _piece" in plan_of(result)


@pytest.mark.parametrize("group_rows", [5, ROW_COUNT])
def test_tied_rows_are_merged(skewed, monkeypatch, group_rows):
    monkeypatch.setattr(crowds, "GROUP_ROWS", group_rows)
    merged = OrderedGroups.of(skewed, ["key"], ["value"], id=F.max("id")).rows
    assert_same_rows(
        merged.select("key", "value", "id"),
        skewed.groupBy("key", "value").agg(F.max("id")),
    )


def test_size_estimate_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert SizedTable.of(spark.range(2).selectExpr("repeat('x', 10) AS code")).is_small
    assert not SizedTable.of(
        spark.range(2).selectExpr("repeat('x', 1000) AS code")
    ).is_small


def test_large_lookup_is_shuffled_and_broadcasts_only_hot_keys(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(crowds, "GROUP_ROWS", 50)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup = spark.range(0, 500).selectExpr("id AS key", "id * 2 AS found")
    joined = lookup_join(skewed, SizedTable.of(lookup), ["key"])
    assert (
        plan_of(joined).count("SortMergeJoin")
        == plan_of(joined).count("BroadcastHashJoin")
        == 1
    )
    assert_same_rows(joined, skewed.join(lookup, "key", "left"))


def test_salted_join_emits_each_pair_once(skewed, tight_limits):
    left = skewed.where("id < 150").selectExpr("key", "id AS left_id")
    right = skewed.where(
        "id BETWEEN 100 AND 300 AND (key != 1 OR id < 110)"
    ).selectExpr("key", "id AS right_id")
    joined = salted_join(left, right, ["key"], "left_id", "right_id")
    partition_ids = {
        row.task
        for row in joined.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    }
    assert len(partition_ids) == num_shuffle_tasks(joined.sparkSession)
    assert_same_rows(joined, left.join(right, "key"))


def test_hot_key_is_salted_even_when_smaller_than_every_bucket(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BUCKETS", 4)
    monkeypatch.setattr(joins, "LANE_ROWS", 10)
    left, right = (
        spark.range(ROW_COUNT).selectExpr("greatest(id, 59) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs = (
        salted_join(left, right, ["key"], "a", "b")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    rows_per_task = Counter(row.task for row in pairs if row.key == 59)
    assert (
        len({(row.a, row.b) for row in pairs}) == len(pairs) == 60 * 60 + ROW_COUNT - 60
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_frontier_expansion_through_hub_is_distributed_across_tasks(spark):
    spokes = spark.range(200, numPartitions=1)
    inbound = spokes.selectExpr(
        "string(id) AS origin", "'hub' AS dest", "1D AS minutes", "1 AS fewest_legs"
    )
    outbound = SizedTable.of(
        spokes.selectExpr("'hub' AS via", "string(id) AS dest", "1D AS cost")
    )
    rows_per_task = dict(
        _expand_frontier(inbound, outbound)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(rows_per_task.values()) == 200 * 199 and len(
        rows_per_task
    ) == num_shuffle_tasks(spark)


def make_mock_session(master: str, configured_dir: str | None) -> Mock:
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set."""
    session = Mock(
        **{"sparkContext.master": master, "conf.get.return_value": configured_dir}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    ensure_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_mock_session("yarn", None))
