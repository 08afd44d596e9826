"""Scorer providers for streaming inference with a saved model, the latest model, or a supplied tree."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.flights import delay_label, has_features, is_key_missing
from offblock.ml.model import DelayModel, ModelStore
from offblock.ml.tree import load_tree
from offblock.operators.messages import decode_messages, screen
from offblock.schemas import FLIGHT, MESSAGE, SCORED_BY_VERSION, TREE_NODE
from offblock.sources.files import read_records
from offblock.sources.json_records import encode_json
from offblock.sources.storage import Location


@dataclass(frozen=True)
class Scorer:
    """A model and the version recorded in its output. Flights require a key unless ``keyless`` is true."""

    model: DelayModel
    version: int | None = None
    keyless: bool = True

    def score(self, messages_df: DataFrame) -> DataFrame:
        """Validate flight messages and replace each valid payload with its scored record."""
        scored_df = screen(
            self.model.predict(decode_messages(messages_df, FLIGHT)),
            **({} if self.keyless else {"no_key": is_key_missing()}),
            missing_feature=~has_features(),
            unseen_category=F.col("unseen"),
        ).withColumns(
            {"label": delay_label(), "model_version": F.lit(self.version).cast("int")}
        )
        payload = F.when(
            F.col("reason").isNull(), encode_json(SCORED_BY_VERSION)
        ).otherwise(F.col("payload"))
        return scored_df.withColumn("payload", payload).select(*MESSAGE.names, "reason")


# Returns the scorer for a batch, given a per-batch file in which to record the selected model version.
ScorerProvider = Callable[[Location], Scorer]


def saved_model(spark: SparkSession, model: str) -> ScorerProvider:
    """Load the current model version once and use it for every batch."""
    scorer = Scorer(ModelStore(spark, model).load())
    return lambda _: scorer


def newest_model(spark: SparkSession, model: str) -> ScorerProvider:
    """Score each batch with the latest model and record its version in ``model_version``.

    Models are hot-swapped without stopping the stream, and a replayed batch is pinned to the version
    from its first attempt. No message is lost or scored twice, even if the models' vocabularies differ.
    """
    store = ModelStore(spark, model)

    @lru_cache(maxsize=1)
    def load_scorer(version: int) -> Scorer:
        return Scorer(store.load(version), version)

    def get_scorer(version_file: Location) -> Scorer:
        if not version_file.exists():
            with version_file.staged() as staging:
                staging.write_text(str(store.current_version()))
        return load_scorer(int(version_file.read_text()))

    load_scorer(store.current_version())
    return get_scorer


def supplied_tree(spark: SparkSession, nodes: str) -> ScorerProvider:
    """Score with a tree loaded once from a node table. Any category is accepted, but flights require a key."""
    scorer = Scorer(
        DelayModel(load_tree(read_records(spark, nodes, TREE_NODE))), keyless=False
    )
    return lambda _: scorer
