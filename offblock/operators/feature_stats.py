"""Exact statistics for the nine features, computed from their value histograms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.defaults import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from offblock.functions.flights import delay_label, has_features
from offblock.functions.numbers import is_finite
from offblock.plans.checkpoints import materialize
from offblock.plans.ordered import OrderedGroups
from offblock.plans.small_tables import fill_missing_groups


def drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Measure each feature's distribution drift between ``train`` and ``test``, from 0 to 1.

    Uses total variation distance for categorical features and the Kolmogorov-Smirnov statistic
    for numeric features.
    """
    combined = train.withColumn("side", F.lit(0)).unionByName(
        test.withColumn("side", F.lit(1))
    )
    abs_diff = F.expr(
        "abs(try_divide(matching_0, total_0) - try_divide(matching_1, total_1))"
    )
    drift_score = F.when(
        F.col("feature").isin(*CATEGORICAL_FEATURES), F.sum(abs_diff) / 2
    ).otherwise(F.max(abs_diff))
    summary = (
        _build_candidate_splits(combined)
        .groupBy("feature")
        .agg(
            F.max("total_0").alias("n_train"),
            F.max("total_1").alias("n_test"),
            drift_score.alias("drift"),
        )
    )
    return fill_missing_groups(summary, "feature", FEATURES).fillna(
        0, ["n_train", "n_test"]
    )


def find_best_splits(flights: DataFrame) -> DataFrame:
    """Find the binary split with the highest Gini gain on the delay label for each feature."""
    labelled = (
        flights.where(has_features())
        .withColumn("side", delay_label())
        .dropna(subset="side")
    )
    splits = _build_candidate_splits(labelled).selectExpr(
        "*",
        "double(matching_0 + matching_1) AS n_yes",
        "double(total_0 + total_1 - matching_0 - matching_1) AS n_no",
    )
    # With two classes, the gain is twice the product of the child weights and their squared
    # difference in delay rate. Unlike a difference of impurities, this cannot round to a negative value.
    gain = F.expr(
        "2 * n_yes * n_no / pow(n_yes + n_no, 2) * pow(matching_1 / n_yes - (total_1 - matching_1) / n_no, 2)"
    )
    best_split = F.max(F.struct(gain.alias("gain"), "category", "threshold")).alias(
        "best"
    )
    summary = (
        splits.where("n_no > 0")
        .groupBy("feature")
        .agg(best_split)
        .select("feature", "best.*")
    )
    return fill_missing_groups(summary, "feature", FEATURES).fillna(0.0, ["gain"])


def _build_candidate_splits(flights: DataFrame) -> DataFrame:
    """Return one row per feature and distinct value, for flights whose ``side`` is 0 or 1.

    ``matching_<side>`` counts the flights whose value equals ``category`` or is at most ``threshold``.
    ``total_<side>`` counts all flights with a non-null, finite value for the feature.
    """
    # Unpivot each feature into a text and a number column, with a placeholder in the unused one.
    stack_args = [f"'{name}', string({name}), 0D" for name in CATEGORICAL_FEATURES]
    stack_args += [f"'{name}', '', double({name})" for name in NUMERIC_FEATURES]
    histogram = materialize(
        flights.selectExpr(
            "side",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, text, number)",
        )
        .where(F.col("text").isNotNull() & is_finite("number"))
        .groupBy("feature", "text", "number")
        .agg(*(F.count_if(F.col("side") == side).alias(f"n_{side}") for side in (0, 1)))
    )
    ordered = OrderedGroups.of(histogram, ["feature"], ["number", "text"])
    is_categorical = f"feature IN {CATEGORICAL_FEATURES}"
    return ordered.with_sums(n_0=F.col("n_0"), n_1=F.col("n_1")).rows.selectExpr(
        "feature",
        f"if({is_categorical}, text, NULL) AS category",
        f"if({is_categorical}, NULL, number) AS threshold",
        *(
            f"if({is_categorical}, n_{side}, n_{side}_so_far) AS matching_{side}"
            for side in (0, 1)
        ),
        *(f"n_{side}_total AS total_{side}" for side in (0, 1)),
    )
