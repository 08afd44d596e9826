"""Label flights, balance the two classes and aggregate flights into weighted training examples."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.defaults import FEATURES, ON_TIME_PERCENT, SEED
from offblock.functions.choices import draw
from offblock.functions.flights import delay_label, has_features
from offblock.functions.numbers import is_at_least
from offblock.schemas import FLIGHT

log = logging.getLogger(__name__)


def with_label(flights: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``label`` and a ``bad_delay`` flag for negative or NaN delays, which belong to neither class.

    With ``strict``, an invalid delay fails the job when the label is evaluated.
    """
    is_invalid = F.col("depdelay").isNotNull() & ~is_at_least("depdelay", 0)
    label = delay_label()
    if strict:
        error_message = F.format_string(
            "flight %s has a delay of %s, which fits no class", "flight_id", "depdelay"
        )
        label = F.when(is_invalid, F.raise_error(error_message)).otherwise(label)
    return flights.withColumns({"label": label, "bad_delay": is_invalid})


def filter_labelled(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid departure delay and add their ``label``."""
    return flights.where(is_at_least("depdelay", 0)).withColumn("label", delay_label())


def filter_trainable(flights: DataFrame) -> DataFrame:
    """Return the labelled flights that have all nine features."""
    return filter_labelled(flights.where(has_features()))


def in_sample(on_time_percent: int = ON_TIME_PERCENT, seed: int = SEED) -> Column:
    """Return a predicate that selects all delayed flights and the given percentage of on-time flights.

    For the same seed, a smaller percentage selects a subset of a larger one.
    """
    return (F.col("label") == 1) | (
        draw(FLIGHT.names, 100, seed, "sample") < on_time_percent
    )


def log_class_counts(on_time: int, delayed: int, on_time_kept: int) -> None:
    log.info(
        "before sampling: %d on time, %d delayed; after: %d on time, %d delayed",
        *(on_time, delayed, on_time_kept, delayed),
    )


def aggregate_examples(
    labelled_flights: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Group flights by features, label and ``extra_cols``, with the row count as ``weight``.

    Schedules repeat weekly, so the result is far smaller than the input, while a weighted fit
    gives the same model. This keeps the repeated passes during training cheap.
    """
    return labelled_flights.groupBy(*FEATURES, "label", *extra_cols).agg(
        F.count("*").alias("weight")
    )


def weight_where(condition: str) -> str:
    """Build a SQL aggregate that sums the weights (flight counts) of the examples matching ``condition``."""
    return f"coalesce(sum(if({condition}, weight, 0)), 0)"


def get_constant_label(examples: DataFrame) -> float | None:
    """Return the label shared by all examples, 0.0 if there are no examples, or None if labels vary.

    Spark ML raises an error for some empty or single-class inputs.
    """
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    return (max_label or 0.0) if min_label == max_label else None
