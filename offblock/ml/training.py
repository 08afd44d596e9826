"""Train the delay decision tree and tune its depth."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from offblock import defaults
from offblock.functions.choices import draw
from offblock.functions.flights import delay_label, has_features
from offblock.ml.categories import OneHotEncoding, Vocabulary, nominal
from offblock.ml.model import DelayModel
from offblock.ml.sampling import (
    aggregate_examples,
    in_sample,
    log_class_counts,
    filter_trainable,
    weight_where,
)
from offblock.ml.tree import MAX_DEPTH, ROOT, Node, Tree, compute_node_class_weights
from offblock.plans.checkpoints import materialize
from offblock.plans.concurrent import map_concurrently
from offblock.plans.small_tables import literal_table
from offblock.schemas import FLIGHT

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and cross-validation settings, including the candidate tree depths."""

    on_time_percent: int = defaults.ON_TIME_PERCENT
    seed: int = defaults.SEED
    depths: Sequence[int] = defaults.DEPTHS
    folds: int = defaults.FOLDS

    def __post_init__(self) -> None:
        if not 0 < self.on_time_percent <= 100:
            raise ValueError("the on-time percentage must be from 1 to 100")
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if not self.depths or not all(1 <= depth <= MAX_DEPTH for depth in self.depths):
            raise ValueError(f"depths must be from 1 to {MAX_DEPTH}")


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class DepthTrial:
    """Per-fold validation results for one candidate depth. Accuracy is None for an empty fold."""

    max_depth: int
    fold_rows: list[int]
    fold_accuracy: list[float | None]

    @property
    def mean_accuracy(self) -> float | None:
        accuracies = [
            accuracy for accuracy in self.fold_accuracy if accuracy is not None
        ]
        return fmean(accuracies) if accuracies else None


@dataclass(frozen=True)
class TuningResult:
    """The model refitted at the best depth, with the cross-validation results for every candidate."""

    model: DelayModel
    depth: int
    trials: Sequence[DepthTrial]

    def trial_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                t.max_depth,
                t.fold_rows,
                t.fold_accuracy,
                t.mean_accuracy,
                t.max_depth == self.depth,
            )
            for t in self.trials
        ]
        schema = "max_depth int, fold_rows array<bigint>, fold_accuracy array<double>, mean_accuracy double"
        return literal_table(spark, rows, f"{schema}, chosen boolean")


def tune(
    flights: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
) -> TuningResult:
    """Balance the classes, select the depth by cross-validated accuracy and refit on the full sample.

    The vocabulary is learned before sampling so that rare categories can still be scored.
    """
    class_counts = Observation()
    class_filters = {
        "on_time": "label = 0",
        "delayed": "label = 1",
        "on_time_kept": "label = 0 AND fold IS NOT NULL",
    }
    metrics = (
        F.expr(weight_where(condition)).alias(name)
        for name, condition in class_filters.items()
    )
    examples = materialize(
        _aggregate_for_tuning(flights, settings).observe(class_counts, *metrics)
    )
    log_class_counts(**class_counts.get)

    sample = TrainingSet.of(
        examples.where(F.col("fold").isNotNull()),
        Vocabulary.learn(examples, weight="weight"),
    )
    full_tree, trials = _cross_validate(sample, settings)
    best_trial = max(
        trials, key=lambda trial: (trial.mean_accuracy or 0, -trial.max_depth)
    )
    log.info(
        "chose depth %d from %s",
        best_trial.max_depth,
        {t.max_depth: t.mean_accuracy for t in trials},
    )
    return TuningResult(
        sample.model_of(full_tree.cut(best_trial.max_depth)),
        best_trial.max_depth,
        trials,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Weighted examples with a ``features`` vector, plus the vocabulary and encoding needed to build a model."""

    examples: DataFrame
    vocabulary: Vocabulary
    encoding: OneHotEncoding

    @classmethod
    def of(cls, examples: DataFrame, vocabulary: Vocabulary) -> TrainingSet:
        """Encode materialized examples and materialize the result, because each fit scans it several times."""
        encoding = OneHotEncoding.of(vocabulary, examples)
        return cls(
            materialize(encoding.encode(examples).withMetadata("label", nominal(2))),
            vocabulary,
            encoding,
        )

    def where(self, condition: Column) -> TrainingSet:
        return replace(self, examples=self.examples.where(condition))

    def fit(self, depth: int) -> DelayModel:
        """Fit a decision tree using Gini impurity and wrap it in a ``DelayModel``."""
        return self.model_of(self.grow(depth))

    def model_of(self, tree: Tree) -> DelayModel:
        return DelayModel(tree, self.vocabulary, tree.importances())

    def grow(self, depth: int) -> Tree:
        """Fit a decision tree using Gini impurity."""
        first_labels = [row.label for row in self.examples.select("label").take(2)]
        if len(first_labels) < 2:
            # There is nothing to split, which Spark ML treats as an error.
            return Tree({ROOT: Node(node_class=max(first_labels, default=0.0))})

        estimator = DecisionTreeClassifier(
            maxDepth=depth,
            maxBins=defaults.MAX_BINS,
            impurity="gini",
            weightCol="weight",
            seed=defaults.SEED,
        )
        spark_model = estimator.fit(self.examples)
        used_feature_indices = (
            spark_model.featureImportances.toArray().nonzero()[0].tolist()
        )
        return Tree.from_fitted(
            spark_model, self.encoding.meanings(used_feature_indices)
        )


def fit_weighted(
    flights: DataFrame,
    depth: int = defaults.DEPTH,
    on_time_percent: int = defaults.ON_TIME_PERCENT,
) -> tuple[DelayModel, DataFrame]:
    """Fit one tree on all trainable flights, down-weighting the on-time class instead of sampling.

    Returns the model and its nodes with per-class flight counts.
    """
    train_set = TrainingSet.of(
        materialize(aggregate_examples(filter_trainable(flights))),
        Vocabulary.learn(flights),
    )
    # Integer weights sum exactly, so tie-breaking is deterministic under any partitioning.
    class_weight = F.when(F.col("label") == 1, 100).otherwise(on_time_percent)
    model = replace(
        train_set,
        examples=train_set.examples.withColumn(
            "weight", F.col("weight") * class_weight
        ),
    ).fit(depth)
    return model, compute_node_class_weights(
        model.tree, train_set.examples, F.col("weight")
    )


def _aggregate_for_tuning(flights: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Aggregate flights into the weighted examples needed for tuning, in a single scan.

    Sampled flights are assigned a ``fold``. The rest contribute only categories and class counts, so their
    numeric features are set to null and they aggregate to a few rows. Unusable flights have a null label.
    """
    labelled = flights.withColumn("label", F.when(has_features(), delay_label()))
    is_sampled = F.col("label").isNotNull() & in_sample(
        settings.on_time_percent, settings.seed
    )
    with_folds = labelled.withColumn(
        "fold",
        F.when(is_sampled, draw(FLIGHT.names, settings.folds, settings.seed, "fold")),
    )
    masked_features = {
        name: F.expr(f"if(fold IS NULL, NULL, {name})")
        for name in defaults.NUMERIC_FEATURES
    }
    return aggregate_examples(with_folds.withColumns(masked_features), "fold")


def _cross_validate(
    sample: TrainingSet, settings: TrainingSettings
) -> tuple[Tree, list[DepthTrial]]:
    """Return the maximum-depth tree fitted on the full sample, and the per-fold results for each depth.

    Trees are built greedily, so a shallow tree is a truncation of a deeper one. One fit per fold therefore
    covers all depths, whereas a grid search would need one per fold and depth, and the full-sample fit
    can run before the best depth is known.
    """

    def evaluate_fold(fold: int) -> Row:
        fold_tree = sample.where(F.col("fold") != fold).grow(max(settings.depths))
        validation = sample.examples.where(F.col("fold") == fold)
        for depth in settings.depths:
            validation = (
                fold_tree.cut(depth)
                .walk(validation)
                .withColumn(f"at_{depth}", F.col("prediction"))
            )
            validation = validation.drop("leaf_path", "prediction")
        correct_predicates = (f"at_{depth} = label" for depth in settings.depths)
        return validation.selectExpr(
            *map(weight_where, ["true", *correct_predicates])
        ).first()

    tasks = [
        partial(sample.grow, max(settings.depths)),
        *(partial(evaluate_fold, fold) for fold in range(settings.folds)),
    ]
    full_tree, *fold_results = map_concurrently(
        sample.examples.sparkSession, lambda task: task(), tasks
    )
    fold_sizes, *correct_by_depth = zip(*fold_results)
    return full_tree, [
        DepthTrial(
            depth,
            list(fold_sizes),
            [n / size if size else None for n, size in zip(correct_counts, fold_sizes)],
        )
        for depth, correct_counts in zip(settings.depths, correct_by_depth)
    ]
