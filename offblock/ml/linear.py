"""Linear models for delay probability and duration.

Spark ML fits the coefficients. Numeric coefficients are then compiled into one SQL expression, and
categorical ones into a lookup table, where an unseen category is treated like the rarest known one.
"""

import sys
from collections.abc import Callable
from itertools import pairwise

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.defaults import FEATURES
from offblock.functions.flights import delay_label, has_features, is_known_delay
from offblock.functions.literals import sql_literal
from offblock.ml.categories import OneHotEncoding, Vocabulary, look_up_categories
from offblock.ml.sampling import (
    aggregate_examples,
    get_constant_label,
    filter_trainable,
)
from offblock.plans.checkpoints import materialize
from offblock.plans.small_tables import literal_table

# Knots at which a numeric feature's effect may change slope, as the hour's does over the day. The outer
# knots also keep an outlier from flattening the effect within the normal range.
_SPLINE_KNOTS = {
    "crsdephour": (0, 5, 9, 13, 17, 20, 24),
    "crsdeptime": (0, 2400),
    "crsarrtime": (0, 2400),
    "crselapsedtime": (0, 1200),
    "dist": (0, 10_000),
}

# Delays are divided by this before summing. The scaling is exact and keeps sums of finite delays from overflowing.
_SUM_UNIT = 2.0**64


def predict_probability(history: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the flights that have all features, with their ``label`` and delay ``probability``.

    The model is trained on all of ``history`` without downsampling, so it reflects the true class frequencies.
    """
    complete_flights = flights.where(has_features()).withColumn("label", delay_label())
    return with_delay_probability(
        materialize(aggregate_examples(filter_trainable(history))), complete_flights
    )


def predict_minutes(history: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the flights that have all features, with their expected delay as ``predicted_minutes``.

    Training uses every known delay, without capping outliers.
    """
    # Least squares on group means, weighted by group size, equals least squares on the flights.
    means = materialize(
        history.where(has_features() & is_known_delay("depdelay"))
        .groupBy(*FEATURES)
        .agg(
            _clip_to_max_float(F.avg(F.col("depdelay") / _SUM_UNIT) * _SUM_UNIT).alias(
                "minutes"
            ),
            F.count("*").alias("weight"),
        )
    )
    # Divide labels by the largest mean so that their squares cannot overflow. The penalty is scaled to match.
    scale = max(means.agg(F.max("minutes")).first()[0] or 0, 1.0)
    ridge = LinearRegression(weightCol="weight", regParam=1 / scale)
    examples = means.withColumn("label", F.col("minutes") / scale)
    complete_flights = flights.where(has_features())
    scaled_predictions = _fit_and_predict(
        ridge, examples, complete_flights, lambda score: F.greatest(score, F.lit(0.0))
    )
    return scaled_predictions.withColumn(
        "predicted_minutes", _clip_to_max_float(F.col("estimate") * scale)
    ).drop("estimate")


def with_delay_probability(examples: DataFrame, flights: DataFrame) -> DataFrame:
    """Add the delay ``probability`` from a logistic regression, lightly regularized to stabilize rare categories."""
    logistic = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-5
    )
    predictions = _fit_and_predict(
        logistic, examples, flights, lambda score: 1 / (1 + F.exp(-score))
    )
    return predictions.withColumnRenamed("estimate", "probability")


def _fit_and_predict(
    estimator: Estimator,
    examples: DataFrame,
    flights: DataFrame,
    inverse_link: Callable[[Column], Column],
) -> DataFrame:
    """Fit on weighted examples, and add ``estimate`` by applying ``inverse_link`` to each flight's linear score."""
    if (constant_label := get_constant_label(examples)) is not None:
        return flights.withColumn("estimate", F.lit(constant_label))
    encoding = OneHotEncoding.of(Vocabulary.learn(examples, weight="weight"))
    basis_exprs = _build_spline_basis(examples)
    model = estimator.fit(encoding.encode(examples, basis_exprs))

    coefficients = model.coefficients.toArray()
    coefficient_table = literal_table(
        flights.sparkSession, enumerate(coefficients), "position int, effect double"
    )
    effects = encoding.slots.bounding(
        materialize(encoding.positions().join(coefficient_table, "position"))
    )
    terms = [
        sql_literal(model.intercept),
        *(
            f"{sql_literal(slope)} * {expr}"
            for slope, expr in zip(
                coefficients[-len(basis_exprs) :], basis_exprs, strict=True
            )
        ),
        *(f"coalesce(_{name}_effect, 0)" for name in encoding.widths),
    ]
    estimate = inverse_link(F.expr(" + ".join(terms))).alias("estimate")
    return look_up_categories(flights, effects, "effect", encoding.widths).select(
        *flights.columns, estimate
    )


def _build_spline_basis(examples: DataFrame) -> list[str]:
    """Return SQL expressions for a linear spline basis spanning the range of the examples.

    Each rises from 0 to 1 between adjacent knots. Outside the training range, a feature's effect is constant.
    """
    ranges = examples.agg(
        *(F.array(F.min(name), F.max(name)) for name in _SPLINE_KNOTS)
    ).first()
    basis_exprs = []
    for (name, knots), (min_value, max_value) in zip(_SPLINE_KNOTS.items(), ranges):
        # Halve the values so that their differences cannot overflow.
        halved_knots = sorted(
            {
                knot / 2
                for knot in (min_value, *knots, max_value)
                if min_value <= knot <= max_value
            }
        )
        for low, high in pairwise(halved_knots):
            scaled_expr = (
                f"({name} / 2 - {sql_literal(low)}) / {sql_literal(high - low)}"
            )
            basis_exprs.append(f"least(greatest({scaled_expr}, 0), 1)")
    # Spark ML cannot fit on an empty vector.
    return basis_exprs or ["0D"]


def _clip_to_max_float(value: Column) -> Column:
    return F.least(value, F.lit(sys.float_info.max))
