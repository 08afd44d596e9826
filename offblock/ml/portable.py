"""Export the delay model as a standard Spark ML pipeline that can be loaded without this library.

The pipeline indexes the categories used in the tree's splits, assembles them with the numeric features
and adds ``prediction``. Other categories match no split, and rows with a null or NaN numeric feature are skipped.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import SparkSession

from offblock.defaults import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from offblock.ml.model import DelayModel
from offblock.ml.tree import ROOT, Node, Tree
from offblock.plans.checkpoints import scratch_folder
from offblock.plans.small_tables import literal_table
from offblock.sources.storage import Location

# Spark ML's on-disk schema for tree nodes, and the placeholder children and split of a leaf.
_SAVED_NODE_SCHEMA = """
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"""
_NO_SPLIT = (-1, -1, (-1, [], -1))


def to_pipeline(spark: SparkSession, model: DelayModel) -> PipelineModel:
    """Convert the model to a pipeline that gives the same prediction for every flight the model can score."""
    # Spark ML stores a tree as a single object, so the nodes must be collected to the driver.
    tree = (
        model.tree
        if isinstance(model.tree, Tree)
        else Tree.from_rows(model.tree.to_table(spark).collect())
    )
    if ROOT not in tree.nodes:
        raise ValueError(
            "a tree without a root predicts nothing and cannot be exported"
        )
    splits = [node for node in tree.nodes.values() if node.can_hold]
    categories = {
        name: sorted({node.category for node in splits if node.feature == name})
        for name in CATEGORICAL_FEATURES
    }
    categories = {name: labels for name, labels in categories.items() if labels}
    indexers = [
        StringIndexerModel.from_labels(labels, name, f"{name}_index", "keep")
        for name, labels in categories.items()
    ]
    input_cols = [*(f"{name}_index" for name in categories), *NUMERIC_FEATURES]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="skip"
    )
    return PipelineModel(
        [
            *indexers,
            assembler,
            _build_classifier(
                spark, _serialize_nodes(tree, categories), len(input_cols)
            ),
        ]
    )


def _serialize_nodes(
    tree: Tree, categories: Mapping[str, Sequence[str]]
) -> list[tuple]:
    """Serialize the nodes in breadth-first order. A missing child becomes a leaf with its parent's class."""
    features = [*categories, *NUMERIC_FEATURES]
    rows = []
    queue = [(ROOT, tree.nodes[ROOT])]
    for node_id, (path, node) in enumerate(queue):
        while not node.can_hold and path + "R" in tree.nodes:
            path, node = path + "R", tree.nodes[path + "R"]
        split = _NO_SPLIT
        if node.can_hold:
            labels = categories.get(node.feature)
            split_params = (
                ([labels.index(node.category)], len(labels) + 1)
                if labels
                else ([node.threshold], -1)
            )
            split = (
                len(queue),
                len(queue) + 1,
                (features.index(node.feature), *split_params),
            )
            leaf = ("", Node(node_class=node.node_class))
            queue += [
                (
                    (path + side, tree.nodes[path + side])
                    if path + side in tree.nodes
                    else leaf
                )
                for side in "LR"
            ]
        rows.append(
            (
                node_id,
                node.node_class,
                0.0,
                [1 - node.node_class, node.node_class],
                1,
                0.0,
                *split,
            )
        )
    return rows


def _build_classifier(
    spark: SparkSession, nodes: Sequence[tuple], n_features: int
) -> DecisionTreeClassificationModel:
    """Write the nodes in Spark ML's model format and load them, since a tree can only be fitted or loaded."""
    metadata = {
        "class": "org.apache.spark.ml.classification.DecisionTreeClassificationModel",
        "uid": "delay_tree",
        "timestamp": 0,
        "sparkVersion": spark.version,
        # Nodes store a class but no class distribution, so the probability columns are disabled.
        "paramMap": {"impurity": "gini", "probabilityCol": "", "rawPredictionCol": ""},
        "defaultParamMap": {},
        "numFeatures": n_features,
        "numClasses": 2,
    }
    model_dir = Location(spark, scratch_folder(spark))
    (model_dir / "metadata" / "part-00000").write_text(json.dumps(metadata))
    literal_table(spark, nodes, _SAVED_NODE_SCHEMA).write.parquet(
        (model_dir / "data").path
    )
    return DecisionTreeClassificationModel.read().session(spark).load(model_dir.path)
