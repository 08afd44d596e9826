"""Pure Python reference implementations of the flight and decision tree logic, used to verify Spark results."""

import math
from statistics import fmean

from offblock.defaults import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES


def is_known(minutes: float | None) -> bool:
    return minutes is not None and 0 <= minutes < math.inf


def label_of(flight: dict) -> float | None:
    delay = flight["depdelay"]
    return float(delay >= 40) if delay is not None and delay >= 0 else None


def is_complete(flight: dict) -> bool:
    return all(flight[name] is not None for name in FEATURES) and all(
        math.isfinite(flight[name]) for name in NUMERIC_FEATURES
    )


def is_usable(flight: dict) -> bool:
    return is_complete(flight) and label_of(flight) is not None


def filter_scorable(flights: list[dict], train_flights: list[dict]) -> list[dict]:
    """Return flights with complete features whose categories all occur in ``train_flights``."""
    vocabulary = {
        name: {row[name] for row in train_flights} for name in CATEGORICAL_FEATURES
    }
    return [
        row
        for row in flights
        if is_complete(row)
        and all(row[name] in vocabulary[name] for name in vocabulary)
    ]


def goes_left(flight: dict, feature: str, value: str | float) -> bool:
    return (
        str(flight[feature]) == value
        if feature in CATEGORICAL_FEATURES
        else flight[feature] <= value
    )


def split_values(flights: list[dict], feature: str) -> set:
    return {
        str(row[feature]) if feature in CATEGORICAL_FEATURES else row[feature]
        for row in flights
    }


def gini_gain(
    flights: list[dict], feature: str, value: str | float, on_time_weight: float = 1.0
) -> float:
    def weighted_counts(rows):
        delayed = sum(map(label_of, rows))
        return delayed, (len(rows) - delayed) * on_time_weight

    def weighted_impurity(rows):
        delayed, on_time = weighted_counts(rows)
        return 2 * delayed * on_time / (delayed + on_time) if rows else 0.0

    children = (
        [row for row in flights if goes_left(row, feature, value) == is_left]
        for is_left in (True, False)
    )
    return (weighted_impurity(flights) - sum(map(weighted_impurity, children))) / sum(
        weighted_counts(flights)
    )


def mean_recall(pairs: list[tuple]) -> float:
    """Compute macro-averaged recall over both classes from (label, prediction) pairs."""
    non_null_pairs = [pair for pair in pairs if None not in tuple(pair)]
    return fmean(
        fmean(
            predicted == label
            for label, predicted in non_null_pairs
            if label == class_label
        )
        for class_label in (0, 1)
    )


def auc(pairs: list[tuple]) -> float:
    """Compute ROC AUC from (label, score) pairs: the probability that a delayed flight outranks an on-time one."""
    delayed, on_time = (
        [score for label, score in pairs if label == class_label]
        for class_label in (1, 0)
    )
    return fmean(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in delayed
        for neg_score in on_time
    )
