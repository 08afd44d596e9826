"""Graph algorithms on the route network. The archive is scanned once; iterations use only the routes."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from offblock.defaults import DELAY_MINUTES
from offblock.functions.flights import is_known_delay
from offblock.functions.numbers import is_finite_at_least, is_finite
from offblock.plans.checkpoints import materialize
from offblock.plans.crowds import num_shuffle_tasks
from offblock.plans.joins import SizedTable, lookup_join, salted_join

_ITERATIONS_PER_CHECKPOINT = 4
_DANGLING_POOL_NODE = "pool"


def delay_pagerank(
    records: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of airports, weighting each route by its number of delayed departures.

    Dangling nodes (airports without outgoing routes) distribute their score evenly to all airports.
    An extra pool node tracks their total: it receives a copy of their incoming contributions and
    links to every airport. Each iteration is thus one join and one sum, with no global aggregate.
    """
    delayed = _drop_self_loops(records).where(
        is_finite_at_least("dep_delay_new", DELAY_MINUTES)
    )
    routes = materialize(delayed.groupBy("origin", "dest").count())
    endpoints = routes.selectExpr(
        "stack(2, dest, count, 0L, origin, 0L, count) AS (airport, inward, outward)"
    )
    airports = SizedTable.of(
        endpoints.groupBy("airport").agg(
            F.sum("inward").alias("delayed_in"), F.sum("outward").alias("delayed_out")
        )
    )
    uniform_share = 1 / max(airports.n_rows, 1)
    edges = materialize(_build_transition_edges(routes, airports, uniform_share))

    # A node's initial score is its edge weight from the pool: one uniform share per airport it represents.
    base_score = F.sum(F.when(F.col("node") == _DANGLING_POOL_NODE, F.col("share")))
    target_node = F.col("target").alias("node")
    scores = SizedTable.of(edges.groupBy(target_node).agg(base_score.alias("score")))
    next_score = (
        (1 - damping) * base_score + damping * F.sum(F.col("share") * F.col("score"))
    ).alias("score")
    for iteration in range(1, iterations + 1):
        updated = (
            lookup_join(edges, scores, ["node"]).groupBy(target_node).agg(next_score)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or not scores.is_small:
            updated = materialize(updated)
        scores = scores.bounding(updated)

    airport_nodes = airports.rows.withColumn("node", F.expr(_node("airport")))
    return airport_nodes.join(scores.join_side(), "node").select(
        "airport", "score", "delayed_in", "delayed_out"
    )


def _node(airport_col: str) -> str:
    """Return the SQL expression for an airport's node ID, prefixed to avoid colliding with the pool node."""
    return f"'airport ' || {airport_col}"


def _build_transition_edges(
    routes: DataFrame, airports: SizedTable, uniform_share: float
) -> DataFrame:
    """Build edges holding the ``share`` of each ``node``'s score that goes to each ``target``."""

    def get_out_degrees(endpoint: str) -> SizedTable:
        return airports.bounding(
            airports.rows.selectExpr(
                f"airport AS {endpoint}", f"delayed_out AS {endpoint}_out"
            )
        )

    weighted = lookup_join(
        lookup_join(routes, get_out_degrees("origin"), ["origin"]),
        get_out_degrees("dest"),
        ["dest"],
    )
    route_edges = weighted.selectExpr(
        f"{_node('origin')} AS node", "dest", "dest_out", "count / origin_out AS share"
    )
    pool_edges = airports.rows.select(
        F.lit(_DANGLING_POOL_NODE), "airport", "delayed_out", F.lit(uniform_share)
    )
    targets_sql = f"if(dest_out = 0, array({_node('dest')}, '{_DANGLING_POOL_NODE}'), array({_node('dest')}))"
    return route_edges.union(pool_edges).selectExpr(
        "node", f"explode({targets_sql}) AS target", "share"
    )


def find_shortest_paths(records: DataFrame) -> DataFrame:
    """Find the minimum expected minutes and the fewest legs for each pair of connected airports.

    A route's cost is its mean scheduled time plus mean arrival delay. Runs Bellman-Ford from all
    origins at once: each iteration extends only the paths improved by the previous one, until convergence.
    """
    valid_records = _drop_self_loops(records).where(
        is_finite("crs_elapsed_time")
        & (F.col("crs_elapsed_time") > 0)
        & is_known_delay("arr_delay_new")
    )
    cost = F.avg(F.col("crs_elapsed_time") + F.col("arr_delay_new"))
    routes = SizedTable.of(
        valid_records.groupBy("origin", "dest").agg(cost.alias("cost"))
    )
    edges = routes.bounding(routes.rows.withColumnRenamed("origin", "via"))
    best_paths = routes.rows.selectExpr(
        "origin",
        "dest",
        "cost AS minutes",
        "1 AS fewest_legs",
        "cost AS direct_minutes",
        "true AS improved",
    )
    n_improved = routes.n_rows
    while n_improved:
        progress = Observation()
        best_paths = materialize(
            _relax_paths(best_paths, edges).observe(
                progress, F.count_if("improved").alias("n")
            )
        )
        n_improved = progress.get["n"]
    return best_paths.drop("improved")


def _expand_frontier(frontier: DataFrame, edges: SizedTable) -> DataFrame:
    """Extend each frontier path by every outgoing edge of its destination."""
    paths = frontier.withColumnRenamed("dest", "via")
    if edges.is_small:
        # The few rows that reach a hub fan out to all its routes, so repartition regardless of input size.
        extended = paths.repartition(
            num_shuffle_tasks(paths.sparkSession), "origin"
        ).join(edges.join_side(), "via")
    else:
        extended = salted_join(paths, edges.rows, ["via"], "origin", "dest")
    return extended.where("origin != dest").selectExpr(
        "origin", "dest", "minutes + cost AS minutes", "fewest_legs + 1 AS fewest_legs"
    )


def _relax_paths(best_paths: DataFrame, edges: SizedTable) -> DataFrame:
    """Run one relaxation step, extending each newly improved path by one edge."""
    extended = _expand_frontier(best_paths.where("improved"), edges)
    candidates = best_paths.withColumn("known", F.col("minutes")).unionByName(
        extended, allowMissingColumns=True
    )
    return candidates.groupBy("origin", "dest").agg(
        *(
            F.min(name).alias(name)
            for name in ("minutes", "fewest_legs", "direct_minutes")
        ),
        F.expr("coalesce(min(minutes) < min(known), true) AS improved"),
    )


def _drop_self_loops(records: DataFrame) -> DataFrame:
    return records.where(F.col("origin") != F.col("dest"))
