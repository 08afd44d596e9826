"""Delay model experiments: classifier comparison, sampling rate sweeps and monthly backtesting."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from offblock.defaults import DEPTH, MAX_BINS, SEED
from offblock.functions.flights import extract_key_date
from offblock.ml.categories import Vocabulary
from offblock.ml.linear import with_delay_probability
from offblock.ml.sampling import (
    aggregate_examples,
    in_sample,
    get_constant_label,
    filter_trainable,
    weight_where,
)
from offblock.ml.training import TrainingSet
from offblock.ml.tree import Tree
from offblock.plans.checkpoints import materialize, scratch_folder
from offblock.plans.concurrent import map_concurrently
from offblock.plans.ordered import OrderedGroups
from offblock.plans.small_tables import literal_table, fill_missing_groups

ON_TIME_SAMPLE_PERCENTS = (10, 29, 50, 100)

_METRICS_SCHEMA = "n_test bigint, n_delayed bigint, caught bigint, false_alarms bigint, accuracy double"


def classifier_contest(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit four classifiers on one balanced sample and evaluate them on the same test set."""
    spark = train.sparkSession
    vocabulary = Vocabulary.learn(train)
    sample = TrainingSet.of(
        materialize(aggregate_examples(filter_trainable(train).where(in_sample()))),
        vocabulary,
    )
    examples = sample.examples
    held_out = materialize(
        sample.encoding.encode(
            vocabulary.known(aggregate_examples(filter_trainable(test)))
        )
    )
    constant_label = get_constant_label(examples)
    common_params = {
        "weightCol": "weight",
        "seed": SEED,
        "minWeightFractionPerNode": 0.01,
    }
    tree_estimators = {
        "decision_tree": DecisionTreeClassifier(
            maxDepth=DEPTH, maxBins=MAX_BINS, **common_params
        ),
        "random_forest": RandomForestClassifier(
            numTrees=30, maxDepth=6, **common_params
        ),
        "boosted_trees": GBTClassifier(
            maxIter=10, maxDepth=3, stepSize=0.2, **common_params
        ),
    }

    def fit_and_score(name: str) -> DataFrame:
        scored = held_out
        if constant_label is not None:
            probability = F.lit(constant_label)
        elif name in tree_estimators:
            scored = _strip_training_summary(
                tree_estimators[name].fit(examples), spark
            ).transform(held_out)
            probability = vector_to_array("probability")[1]
        else:
            scored = with_delay_probability(examples.drop("features"), held_out)
            probability = F.col("probability")
        return scored.select(
            F.lit(name).alias("model"), probability.alias("chance"), "label", "weight"
        )

    model_names = [*tree_estimators, "logistic_regression"]
    metrics = compute_model_metrics(
        reduce(DataFrame.union, map_concurrently(spark, fit_and_score, model_names))
    )
    return fill_missing_groups(metrics, "model", model_names).fillna(
        0, ["n_test", "n_delayed"]
    )


def compute_model_metrics(scored: DataFrame) -> DataFrame:
    """Compute accuracy, recall and exact AUC per ``model`` from ``chance``, ``label`` and ``weight``."""
    score_counts = materialize(
        scored.groupBy("model", "chance").agg(
            F.expr("sum(if(label = 1, weight, 0)) AS delayed"),
            F.expr("sum(if(label = 0, weight, 0)) AS on_time"),
        )
    )
    ordered = OrderedGroups.of(score_counts, ["model"], ["chance"])
    ranked = ordered.with_sums(on_time=F.col("on_time")).rows
    delayed = F.col("delayed")
    on_time = F.col("on_time")
    predicts_delay = F.col("chance") > 0.5
    n_test = F.sum(delayed + on_time)
    n_delayed = F.sum(delayed)
    # Count the (delayed, on-time) pairs in which the delayed flight scores higher. Ties count as half.
    concordant_pairs = F.sum(delayed * (F.col("on_time_so_far") - on_time / 2))
    return ranked.groupBy("model").agg(
        n_test.alias("n_test"),
        n_delayed.alias("n_delayed"),
        (F.sum(F.when(predicts_delay, delayed).otherwise(on_time)) / n_test).alias(
            "accuracy"
        ),
        F.try_divide(
            F.sum(F.when(predicts_delay, delayed).otherwise(0)), n_delayed
        ).alias("late_recall"),
        F.try_divide(concordant_pairs, n_delayed.cast("double") * F.sum(on_time)).alias(
            "auc"
        ),
    )


def sweep_sampling_rates(
    train: DataFrame, test: DataFrame, percents: Sequence[int] = ON_TIME_SAMPLE_PERCENTS
) -> DataFrame:
    """Fit a tree for each on-time sampling percentage and report its true positives, false positives and accuracy."""
    vocabulary = Vocabulary.learn(train)
    # The samples are nested, so one table serves them all if each flight is tagged with the smallest that contains it.
    min_percent = F.coalesce(
        *(F.when(in_sample(percent), percent) for percent in sorted(percents))
    )
    samples = TrainingSet.of(
        materialize(
            aggregate_examples(filter_trainable(train), min_percent.alias("kept_from"))
        ),
        vocabulary,
    )
    held_out = materialize(vocabulary.known(aggregate_examples(filter_trainable(test))))

    def evaluate_rate(percent: int) -> tuple:
        model = samples.where(F.col("kept_from") <= percent).fit(DEPTH)
        return (percent, *_evaluate_tree(model.tree, held_out))

    spark = train.sparkSession
    return literal_table(
        spark,
        map_concurrently(spark, evaluate_rate, percents),
        f"kept_percent int, {_METRICS_SCHEMA}",
    )


def backtest(flights: DataFrame) -> DataFrame:
    """For each month after the first, fit a tree on all earlier months and evaluate it on that month."""
    month = F.col("month")
    flight_month = F.substring(
        extract_key_date().cast("string"), 1, len("yyyy-MM")
    ).alias("month")
    examples = materialize(
        aggregate_examples(
            filter_trainable(flights), flight_month, in_sample().alias("sampled")
        )
    )
    # Safe to collect: there is only one row per month.
    monthly_counts = dict(
        examples.where(month.isNotNull()).groupBy(month).agg(F.sum("weight")).collect()
    )

    def evaluate_month(test_month: str) -> tuple:
        train = examples.where(month < test_month)
        vocabulary = Vocabulary.learn(train, weight="weight")
        model = TrainingSet.of(train.where("sampled"), vocabulary).fit(DEPTH)
        n_train = sum(
            count
            for year_month, count in monthly_counts.items()
            if year_month < test_month
        )
        return (
            test_month,
            n_train,
            *_evaluate_tree(model.tree, examples.where(month == test_month)),
        )

    spark = flights.sparkSession
    metrics = map_concurrently(spark, evaluate_month, sorted(monthly_counts)[1:])
    return literal_table(
        spark, metrics, f"test_month string, n_train bigint, {_METRICS_SCHEMA}"
    )


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Drop the model's training summary by saving and reloading the model.

    The summary references the session, and Spark 4.1 cannot serialize a session for tasks once it has
    observed metrics.
    """
    if not getattr(model, "hasSummary", False):
        return model
    path = scratch_folder(spark)
    model.write().session(spark).save(path)
    return type(model).read().session(spark).load(path)


def _evaluate_tree(tree: Tree, examples: DataFrame) -> Row:
    """Evaluate a tree on weighted examples and return the metrics in ``_METRICS_SCHEMA`` order."""
    counts = map(
        weight_where,
        ["true", "label = 1", "alarm AND label = 1", "alarm AND label = 0"],
    )
    accuracy = f"try_divide({weight_where('alarm = (label = 1)')}, sum(weight))"
    return (
        tree.walk(examples)
        .withColumn("alarm", F.col("prediction") == 1)
        .selectExpr(*counts, accuracy)
        .first()
    )
