"""Reports and metrics on scored flights from a holdout set, a table or a stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.flights import is_delayed, is_known_delay, extract_key_date
from offblock.operators.archive_reports import with_archive_delay
from offblock.operators.delay_reports import SEGMENT_COLUMNS, SEGMENTS
from offblock.plans.grouping import sum_by_grouping_sets

# Grouping columns of each prediction report, in addition to the predicted class.
REPORTS = {"class": (), "origin_label": ("origin", "label")} | SEGMENTS
REPORT_GROUP_COLUMNS = ("report", *SEGMENT_COLUMNS, "label", "pred_dtree")

# The four confusion matrix outcomes, as (predicted, actual).
CONFUSION_OUTCOMES = {
    "caught": (1.0, 1.0),
    "missed": (0.0, 1.0),
    "false_alarms": (1.0, 0.0),
    "cleared": (0.0, 0.0),
}

_FLIGHT_COUNT_COL = "n_tallied"


def has_outcome(name: str) -> Column:
    """True for flights with the named outcome from ``CONFUSION_OUTCOMES``."""
    predicted, actual = CONFUSION_OUTCOMES[name]
    return (F.col("pred_dtree") == predicted) & (F.col("label") == actual)


def has_label_and_prediction() -> Column:
    """True when both the predicted and the actual class are known."""
    return F.col("label").isin(0.0, 1.0) & F.col("pred_dtree").isin(0.0, 1.0)


def pre_aggregate_counts(scored: DataFrame) -> DataFrame:
    """Aggregate scored flights into counts that ``prediction_counts`` and ``confusion_metrics`` also accept.

    Materialize the result to compute both from a single pass over the flights.
    """
    return scored.groupBy(*SEGMENT_COLUMNS, "label", "pred_dtree").agg(
        F.count("*").alias(_FLIGHT_COUNT_COL)
    )


def _flights_per_row(scored: DataFrame) -> Column:
    return F.col(_FLIGHT_COUNT_COL) if _FLIGHT_COUNT_COL in scored.columns else F.lit(1)


def prediction_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the eight ``REPORTS`` for each value of ``by``, unsorted.

    ``countp`` counts flights in the class report and predictions elsewhere, so it is 0 where there
    is no prediction. ``countl`` counts labels, in ``origin_label`` only.
    """
    grouping_sets = {
        name: (*columns, "pred_dtree") for name, columns in REPORTS.items()
    }
    counts = sum_by_grouping_sets(
        scored, grouping_sets, {"n": F.sum(_flights_per_row(scored))}, by
    )
    report, n = F.col("report"), F.col("n")
    countp = F.when((report == "class") | F.col("pred_dtree").isNotNull(), n).otherwise(
        0
    )
    countl = F.when(
        report == "origin_label", F.when(F.col("label").isNotNull(), n).otherwise(0)
    )
    return counts.select(
        *by, *REPORT_GROUP_COLUMNS, countp.alias("countp"), countl.alias("countl")
    )


def prediction_reports(scored: DataFrame) -> DataFrame:
    """Compute the eight ``REPORTS``, each sorted by its dimensions."""
    return prediction_counts(scored).orderBy(*REPORT_GROUP_COLUMNS)


def confusion_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with class counts, accuracy and the four confusion matrix ratios.

    *Positive* means on time, and every ratio is relative to all flights. A flight missing its label
    or prediction counts in ``total`` but is neither correct nor wrong.
    """
    label = F.col("label")
    predicted = F.col("pred_dtree")
    is_correct = label == predicted
    is_wrong = label != predicted
    count_conditions = {
        "label0": label == 0,
        "label1": label == 1,
        "pred0": predicted == 0,
        "pred1": predicted == 1,
        "correct": is_correct,
        "wrong": is_wrong,
    }
    ratio_conditions = {
        "ratio_correct": is_correct,
        "ratio_wrong": is_wrong,
        "truep": count_conditions["pred0"] & is_correct,
        "truen": count_conditions["pred1"] & is_correct,
        "falsep": count_conditions["pred0"] & is_wrong,
        "falsen": count_conditions["pred1"] & is_wrong,
    }
    weight = _flights_per_row(scored)

    def count_flights(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))

    total = count_flights(F.lit(True))
    return scored.agg(
        total.alias("total"),
        *(
            count_flights(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(
            F.try_divide(count_flights(condition), total).alias(name)
            for name, condition in ratio_conditions.items()
        ),
    )


def segment_confusion(scored: DataFrame) -> DataFrame:
    """Compute accuracy, precision and recall per segment for flights with a label and a prediction."""
    outcomes = ("caught", "missed", "false_alarms")
    measures = {"n": F.count("*")} | {
        name: F.count_if(has_outcome(name)) for name in outcomes
    }
    n, true_positives, false_negatives, false_positives = map(F.col, measures)
    return sum_by_grouping_sets(
        scored.where(has_label_and_prediction()), SEGMENTS, measures
    ).select(
        "report",
        *SEGMENT_COLUMNS,
        *measures,
        ((n - false_negatives - false_positives) / n).alias("accuracy"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "late_precision"
        ),
        F.try_divide(true_positives, true_positives + false_negatives).alias(
            "late_recall"
        ),
    )


def daily_accuracy(scored: DataFrame) -> DataFrame:
    """Compute daily and cumulative accuracy by flight date, with a baseline that always predicts on time."""
    is_evaluable = has_label_and_prediction()
    daily_counts = (
        scored.groupBy(extract_key_date().alias("fl_date"))
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(is_evaluable).alias("n_judged"),
            F.count_if(is_evaluable & (F.col("label") == F.col("pred_dtree"))).alias(
                "n_right"
            ),
            F.count_if(is_evaluable & (F.col("label") == 0)).alias("n_on_time"),
        )
        .where(F.col("fl_date").isNotNull())
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative = Window.orderBy("fl_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_counts.select(
        "fl_date",
        "n_flights",
        "n_judged",
        F.try_divide("n_right", "n_judged").alias("accuracy"),
        F.try_divide("n_on_time", "n_judged").alias("baseline"),
        F.try_divide(
            F.sum("n_right").over(cumulative), F.sum("n_judged").over(cumulative)
        ).alias("accuracy_to_date"),
    )


def delay_minutes_by_outcome(scored: DataFrame, records: DataFrame) -> DataFrame:
    """Sum the minutes of long delays per origin, split by whether the delay was predicted or missed."""
    joined = with_archive_delay(scored, records.where(is_known_delay("dep_delay_new")))
    predicted_delayed = F.col("pred_dtree").eqNullSafe(1.0)

    def sum_delay_minutes(condition: Column) -> Column:
        return F.sum(
            F.when(is_delayed("depdelay") & condition, F.col("depdelay")).otherwise(0.0)
        )

    caught_minutes = sum_delay_minutes(predicted_delayed)
    missed_minutes = sum_delay_minutes(~predicted_delayed)
    return joined.groupBy("origin").agg(
        F.count("*").alias("n_flights"),
        F.count("depdelay").alias("n_matched"),
        caught_minutes.alias("caught_minutes"),
        missed_minutes.alias("missed_minutes"),
        F.try_divide(caught_minutes, caught_minutes + missed_minutes).alias(
            "caught_share"
        ),
    )


def select_report(reports: DataFrame, name: str) -> DataFrame:
    """Select one of the ``REPORTS`` from a combined result, dropping the dimensions it does not use."""
    if "report" not in reports.columns:
        raise ValueError("this result is not broken down into reports")
    unused_cols = {*SEGMENT_COLUMNS, "label"} - set(REPORTS[name])
    return reports.where(F.col("report") == name).drop("report", *unused_cols)
