"""Decision trees that operate on unencoded flight columns.

Spark ML fits a tree on feature vectors. Its splits are then mapped back to the source columns,
so that scoring is a single CASE expression in generated code, with no encoding, UDF or shuffle.
A tree supplied as a table of nodes is scored the same way, or by joins if it is very large.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.defaults import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from offblock.functions.flights import has_features
from offblock.functions.literals import sql_literal
from offblock.ml.categories import FeatureSlot
from offblock.plans.checkpoints import materialize
from offblock.plans.joins import SizedTable, lookup_join
from offblock.plans.small_tables import literal_table
from offblock.schemas import TREE_NODE

ROOT = "T"

# The maximum tree depth supported by Spark ML.
MAX_DEPTH = 30

# Trees with up to this many nodes are inlined in the query plan, which is sent to every task.
INLINE_NODES = 8191

_LEVELS_PER_CHECKPOINT = 32


@dataclass(frozen=True)
class Node:
    """A tree node. Rows go left if the feature equals ``category`` or is at most ``threshold``."""

    feature: str | None = None
    category: str | None = None
    threshold: float | None = None
    node_class: float = 0.0

    @property
    def can_hold(self) -> bool:
        """Whether the node has a valid split. The predicate of a leaf or incomplete node is always false."""
        if self.feature in CATEGORICAL_FEATURES:
            return self.category is not None
        return (
            self.feature in NUMERIC_FEATURES
            and self.threshold is not None
            and not math.isnan(self.threshold)
        )

    def test_sql(self) -> str:
        if not self.can_hold:
            return "false"
        if self.feature in CATEGORICAL_FEATURES:
            return f"string({self.feature}) = {sql_literal(self.category)}"
        return f"{self.feature} <= {sql_literal(self.threshold)}"


@dataclass(frozen=True)
class Tree:
    """A decision tree with nodes keyed by path: ``T`` is the root and each child appends ``L`` or ``R``.

    Traversal ends when the selected child does not exist. A newly fitted tree also stores the
    ``gains`` of its splits: the impurity decrease multiplied by the total weight at the node.
    """

    nodes: Mapping[str, Node]
    gains: Mapping[str, float] = field(default_factory=dict, compare=False)

    @classmethod
    def from_rows(cls, rows: Iterable[Sequence]) -> Tree:
        return cls({path: Node(*fields) for path, *fields in rows})

    @classmethod
    def from_fitted(
        cls, model: DecisionTreeClassificationModel, slots: Mapping[int, FeatureSlot]
    ) -> Tree:
        """Convert a Spark ML tree, using ``slots`` to map vector indices to features and categories."""
        nodes, gains = {}, {}
        # The nodes are public in Scala but have no Python wrapper.
        stack = [(ROOT, model._call_java("rootNode"))]
        while stack:
            path, node = stack.pop()
            if node.getClass().getSimpleName() == "LeafNode":
                nodes[path] = Node(node_class=node.prediction())
                continue
            split = node.split()
            left = node.leftChild()
            right = node.rightChild()
            slot = slots[split.featureIndex()]
            threshold = split.threshold() if slot.category is None else None
            if slot.category is not None and split.leftCategories()[0] == 0:
                left, right = right, left
            nodes[path] = Node(
                slot.feature, slot.category, threshold, node.prediction()
            )
            gains[path] = node.gain() * node.impurityStats().count()
            stack += [(path + "L", left), (path + "R", right)]
        return cls(nodes, gains)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return literal_table(
            spark,
            [(path, *astuple(self.nodes[path])) for path in sorted(self.nodes)],
            TREE_NODE,
        )

    def cut(self, depth: int) -> Tree:
        """Truncate the tree to ``depth`` and prune redundant splits. Equivalent to fitting at that depth."""
        nodes = {path: node for path, node in self.nodes.items() if len(path) <= depth}
        nodes |= {
            path: Node(node_class=node.node_class)
            for path, node in self.nodes.items()
            if len(path) == depth + 1
        }
        for path in sorted(nodes, key=len, reverse=True):
            left = nodes.get(path + "L")
            right = nodes.get(path + "R")
            if left and left == right and left.feature is None:
                nodes[path] = left
                del nodes[path + "L"], nodes[path + "R"]
        return Tree(
            nodes,
            {path: gain for path, gain in self.gains.items() if path + "L" in nodes},
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total gain, or all zeros if the tree has no splits."""
        feature_importances = dict.fromkeys(FEATURES, 0.0)
        total_gain = math.fsum(self.gains.values())
        for path, gain in sorted(self.gains.items()):
            feature_importances[self.nodes[path].feature] += gain / total_gain
        return feature_importances

    def walk(self, flights: DataFrame) -> DataFrame:
        """Score flights, adding ``leaf_path`` and ``prediction``. Both are null if a feature is missing."""
        if len(self.nodes) > INLINE_NODES:
            return TreeTable.of(self.to_table(flights.sparkSession)).walk(flights)
        output_cols = {
            "leaf_path": self._case(lambda path: path).cast("string"),
            "prediction": self._case(lambda path: self.nodes[path].node_class).cast(
                "double"
            ),
        }
        return flights.withColumns(
            {name: F.when(has_features(), expr) for name, expr in output_cols.items()}
        )

    def _case(self, get_leaf_value: Callable[[str], str | float]) -> Column:
        subtree_sizes = Counter(
            path[:length] for path in self.nodes for length in range(1, len(path) + 1)
        )

        def subtree_sql(path: str) -> str:
            # Nest only the smaller subtree, so that even an unbalanced tree gives a shallow expression.
            branches = []
            while path in self.nodes and subtree_sizes[path] > 1:
                predicate = self.nodes[path].test_sql()
                nested, path = sorted(
                    (path + "L", path + "R"), key=subtree_sizes.__getitem__
                )
                branches.append(
                    f"WHEN {predicate if nested[-1] == 'L' else f'NOT {predicate}'} THEN {subtree_sql(nested)}"
                )
            leaf_sql = sql_literal(
                get_leaf_value(path if path in self.nodes else path[:-1])
            )
            return (
                f"CASE {' '.join(branches)} ELSE {leaf_sql} END"
                if branches
                else leaf_sql
            )

        return F.expr(subtree_sql(ROOT)) if ROOT in self.nodes else F.lit(None)


@dataclass(frozen=True)
class TreeTable:
    """A tree too large to inline in a query plan, stored as a table and traversed with one join per level."""

    nodes: SizedTable
    levels: int

    @classmethod
    def of(cls, nodes: DataFrame) -> TreeTable:
        sized_nodes = SizedTable.of(nodes.select(*TREE_NODE.names))
        return cls(
            sized_nodes,
            sized_nodes.rows.agg(F.max(F.length("node_path"))).first()[0] or 0,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.nodes.rows

    def walk(self, flights: DataFrame) -> DataFrame:
        """Score flights using joins, with the same output as ``Tree.walk``."""
        branches = [
            f"WHEN '{name}' THEN string({name}) = _node.category"
            for name in CATEGORICAL_FEATURES
        ]
        branches += [
            f"WHEN '{name}' THEN {name} <= nanvl(_node.threshold, NULL)"
            for name in NUMERIC_FEATURES
        ]
        child_path = F.expr(
            f"_node.node_path || if(CASE _node.feature {' '.join(branches)} END, 'L', 'R')"
        )

        scored = flights.withColumns(
            {
                "_next": F.when(has_features(), ROOT),
                "_stop": F.lit(None).cast(TREE_NODE),
            }
        )
        for level in range(1, self.levels + 1):
            nodes = self.nodes.rows.where(F.length("node_path") == level)
            nodes = nodes.select(
                F.col("node_path").alias("_next"), F.struct("*").alias("_node")
            )
            # Size each level of a large tree separately, because its upper levels can still be broadcast.
            lookup = (
                self.nodes.bounding(nodes)
                if self.nodes.is_small
                else SizedTable.of(nodes)
            )
            updates = {"_next": child_path, "_stop": F.coalesce("_node", "_stop")}
            scored = (
                lookup_join(scored, lookup, ["_next"])
                .withColumns(updates)
                .drop("_node")
            )
            if not lookup.is_small or level % _LEVELS_PER_CHECKPOINT == 0:
                scored = materialize(scored)
        return scored.selectExpr(
            *flights.columns,
            "_stop.node_path AS leaf_path",
            "_stop.node_class AS prediction",
        )


def load_tree(nodes: DataFrame) -> Tree | TreeTable:
    """Load a node table as a ``Tree``, or as a ``TreeTable`` if it is too large to inline."""
    rows = nodes.select(*TREE_NODE.names).take(INLINE_NODES + 1)
    return Tree.from_rows(rows) if len(rows) <= INLINE_NODES else TreeTable.of(nodes)


def compute_node_class_weights(
    tree: Tree | TreeTable, usable_flights: DataFrame, weight: Column
) -> DataFrame:
    """Return every node with the total weights of the on-time and delayed flights that reach it."""
    class_labels = {"n_ontime": 0, "n_delayed": 1}
    leaf_weights = (
        tree.walk(usable_flights)
        .groupBy("leaf_path")
        .agg(
            *(
                F.sum(F.when(F.col("label") == label, weight)).alias(name)
                for name, label in class_labels.items()
            )
        )
    )
    path_prefixes = F.expr(
        "transform(sequence(1, length(leaf_path)), n -> left(leaf_path, n))"
    )
    node_weights = (
        leaf_weights.withColumn("node_path", F.explode(path_prefixes))
        .groupBy("node_path")
        .agg(*(F.sum(name).alias(name) for name in class_labels))
    )
    return (
        tree.to_table(usable_flights.sparkSession)
        .join(node_weights, "node_path", "left")
        .fillna(0, list(class_labels))
    )


def node_report(tree: Tree | TreeTable, usable_flights: DataFrame) -> DataFrame:
    """Report the flight counts at each node and the accuracy of its predicted class."""
    n_flights = F.col("n_ontime") + F.col("n_delayed")
    n_correct = F.expr(
        "CASE node_class WHEN 0 THEN n_ontime WHEN 1 THEN n_delayed ELSE 0 END"
    )
    return compute_node_class_weights(tree, usable_flights, F.lit(1)).select(
        "node_path",
        "node_class",
        n_flights.alias("n_flights"),
        "n_delayed",
        F.try_divide(n_correct, n_flights).alias("accuracy"),
    )
