"""The delay model and its versioned store."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.flights import delay_label
from offblock.ml.categories import Vocabulary
from offblock.ml.tree import Tree, TreeTable, load_tree
from offblock.plans.concurrent import map_concurrently
from offblock.plans.joins import SizedTable
from offblock.plans.small_tables import literal_table
from offblock.schemas import CATEGORY_COUNT, TREE_NODE
from offblock.sources.files import read_records
from offblock.sources.storage import Location, Versions

_IMPORTANCES_FILE = "importances.json"


@dataclass(frozen=True)
class DelayModel:
    """A decision tree and its training vocabulary, for scoring unencoded flight records.

    An externally supplied tree has no vocabulary and accepts any category.
    """

    tree: Tree | TreeTable
    vocabulary: Vocabulary | None = field(default=None, compare=False)
    importances: Mapping[str, float] = field(default_factory=dict)

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add the ``unseen`` flag and the predicted class ``pred_dtree``, which is null for unseen categories or missing features."""
        vocabulary = self.vocabulary
        flagged = (
            vocabulary.flag_unseen(flights)
            if vocabulary
            else flights.withColumn("unseen", F.lit(False))
        )
        predictions = self.tree.walk(flagged).withColumn(
            "pred_dtree", F.when(~F.col("unseen"), F.col("prediction"))
        )
        return predictions.drop("leaf_path", "prediction")

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the actual class ``label`` and the predicted class ``pred_dtree``."""
        return self.predict(flights.withColumn("label", delay_label())).drop("unseen")

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalized Gini importance, summed over its one-hot slots."""
        return literal_table(
            spark, self.importances.items(), "feature string, importance double"
        )


class ModelStore:
    """Versioned model storage. Versions are published atomically, so readers never load a partially written model.

    A version holds the Parquet tables ``tree`` and ``vocabulary``, and the feature importances.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = Versions(Location(spark, path))

    def is_empty(self) -> bool:
        return not self._versions.numbers()

    def save(self, model: DelayModel, **reports: DataFrame) -> None:
        """Save the model as the new current version, with each of ``reports`` alongside it as a Parquet table."""
        if (
            model.vocabulary
            and not self.is_empty()
            and model.vocabulary.lacks_a_feature()
        ):
            raise ValueError(
                "the new model can score no flight, so the saved one stays; check the training input"
            )
        spark = self._versions.root.spark
        tables = {"tree": model.tree.to_table(spark).hint("rebalance"), **reports}
        if model.vocabulary:
            tables["vocabulary"] = model.vocabulary.counts.rows
        with self._versions.following().staged() as staging_dir:
            (staging_dir / _IMPORTANCES_FILE).write_text(
                json.dumps(model.importances, indent=1)
            )
            map_concurrently(
                spark,
                lambda name: tables[name].write.parquet((staging_dir / name).path),
                tables,
            )

    def current_version(self) -> int:
        return self._versions.current_number()

    def load(self, version: int | None = None) -> DelayModel:
        """Load the given model version, defaulting to the current one."""
        version_dir = (
            self._versions.current() if version is None else self._versions[version]
        )
        vocabulary_dir = version_dir / "vocabulary"
        return DelayModel(
            load_tree((version_dir / "tree").read_batches(TREE_NODE)),
            (
                Vocabulary(SizedTable.of(vocabulary_dir.read_batches(CATEGORY_COUNT)))
                if vocabulary_dir.exists()
                else None
            ),
            json.loads((version_dir / _IMPORTANCES_FILE).read_text()),
        )

    def report(self, name: str) -> DataFrame:
        """Read a report saved with the current model."""
        report_dir = self._versions.current() / name
        return report_dir.spark.read.parquet(report_dir.path)


def load_model(spark: SparkSession, path: str) -> DelayModel:
    """Load the current model from the store at ``path``. If it has no versions, read ``path`` as a table of tree nodes."""
    store = ModelStore(spark, path)
    return (
        DelayModel(load_tree(read_records(spark, path, TREE_NODE)))
        if store.is_empty()
        else store.load()
    )
