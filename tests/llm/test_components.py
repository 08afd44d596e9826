import random

import pytest
from pyspark.sql import functions as F

from offblock.llm.components import _with_min_neighbour, connected_components
from offblock.plans import crowds
from offblock.plans.joins import SizedTable
from offblock.plans.small_tables import literal_table


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def shuffled_path(length):
    nodes = random.Random(0).sample(range(-length, length), length)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (2, None), (4, 3), (3, 4)],
        shuffled_path(150),
        [(500, n) for n in range(200)] + [(700, 701)],
    ],
    ids=["empty", "odd", "path", "hub"],
)
def test_components_match_union_find(spark, links):
    actual = connected_components(
        literal_table(spark, links, "root long, node long")
    ).collect()
    links = [link for link in links if None not in link]
    roots = reference_components({node for link in links for node in link}, links)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_splitting_high_degree_nodes_preserves_components(spark, tight_limits):
    edges = [(hub, hub + offset) for hub in (100, 300) for offset in range(-40, 40)] + [
        (139, 260),
        (700, 701),
    ]
    actual = connected_components(
        literal_table(spark, edges, "one long, other long")
    ).collect()
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    ("end", "node", "root"), [("root", "id + 1", "0L"), ("node", "4000L", "id")]
)
def test_high_degree_node_does_not_skew_partitions(spark, monkeypatch, end, node, root):
    monkeypatch.setattr(crowds, "GROUP_ROWS", 100)
    edges = SizedTable.of(
        spark.range(4000, numPartitions=4).selectExpr(
            f"{node} AS node", f"{root} AS root"
        )
    )
    stats = (
        _with_min_neighbour(edges, end)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.min("least"))
    )
    assert [partition.n for partition in stats.collect()] == [1000] * 4
