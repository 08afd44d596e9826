"""Distributed connected components for large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.frames import skew_aware_left_join
from offblock.plans.joins import SizedTable


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its connected component.

    ``links`` is a two-column edge list. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star.
    This converges in a polylogarithmic number of iterations and never increases the edge count.
    Adjacency lists are never collected: minima use partial aggregation, and the minimum for a
    high-degree node is broadcast to avoid shuffling its edges. Each step ends in a reliable checkpoint.
    """
    edges = links.toDF("one", "other").where("one != other")
    graph = SizedTable.of(
        edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_forest_of_stars(graph.rows):
        for step in (_large_star, _small_star):
            graph = SizedTable.of(step(graph))
    return graph.rows


def _large_star(links: SizedTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return _with_min_neighbour(links, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(links: SizedTable) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(links, "node")
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _with_min_neighbour(links: SizedTable, endpoint_col: str) -> DataFrame:
    """Add a ``least`` column with the minimum neighbour of ``endpoint_col``, or null if no neighbour is smaller."""
    min_neighbours = (
        links.rows.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "least")
    )
    return skew_aware_left_join(
        links.rows, min_neighbours, endpoint_col, most_per_key=links.n_rows
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    is_unconverged = (F.count("*") > 1) & F.bool_or("is_larger")
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .where("tangled")
        .count()
        == 0
    )
