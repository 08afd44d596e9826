"""Tests for the alternative models and experiments, evaluated on held-out flights."""

from collections import Counter
from statistics import fmean

import pytest

from offblock.ml.experiments import backtest, compute_model_metrics
from offblock.ml.linear import predict_minutes, predict_probability
from offblock.queries import models
from offblock.schemas import DOUBLE, FLIGHT, LONG, TEXT, make_schema
from tests.building import flight, make_df, read_table
from tests.by_hand import (
    auc,
    is_complete,
    is_known,
    is_usable,
    label_of,
    filter_scorable,
)
from tests.comparing import assert_same_rows


def usable_test_labels(data_dir):
    test_rows = filter_scorable(
        read_table(data_dir, "test_flights"), read_table(data_dir, "train_flights")
    )
    return [label_of(row) for row in test_rows if is_usable(row)]


def balanced_accuracy_from_counts(metrics):
    return (
        metrics.caught / metrics.n_delayed
        + 1
        - metrics.false_alarms / (metrics.n_test - metrics.n_delayed)
    ) / 2


def test_all_classifiers_beat_random_auc(spark, small_dir):
    labels = usable_test_labels(small_dir)
    results = models.compare_classifiers(spark, small_dir).collect()
    assert {row.model for row in results} == {
        "decision_tree",
        "random_forest",
        "boosted_trees",
        "logistic_regression",
    }
    assert all(
        (row.n_test, row.n_delayed) == (len(labels), sum(labels))
        and 0.62 < row.auc < 0.9
        for row in results
    )


def test_model_metrics_give_ties_half_credit_in_auc(spark, tight_limits):
    rows = [
        {
            "model": "m",
            "chance": n * 7 % 11 / 10,
            "label": float(n % 3 == 0),
            "weight": 1 + n % 4,
        }
        for n in range(60)
    ]
    pairs = [
        (row["label"], row["chance"]) for row in rows for _ in range(row["weight"])
    ]
    accuracy = fmean(label == (prob > 0.5) for label, prob in pairs)
    delayed_preds = [prob > 0.5 for label, prob in pairs if label]
    metrics = compute_model_metrics(
        make_df(
            spark,
            rows,
            make_schema(model=TEXT, chance=DOUBLE, label=DOUBLE, weight=LONG),
        )
    )
    assert_same_rows(
        metrics,
        [
            (
                "m",
                len(pairs),
                len(delayed_preds),
                accuracy,
                fmean(delayed_preds),
                auc(pairs),
            )
        ],
    )


def test_downsampling_on_time_flights_increases_delay_predictions(spark, small_dir):
    labels = usable_test_labels(small_dir)
    sweep = {
        row.kept_percent: row
        for row in models.sampling_fraction_sweep(spark, small_dir).collect()
    }
    assert {(row.n_test, row.n_delayed) for row in sweep.values()} == {
        (len(labels), sum(labels))
    }
    assert (
        sweep[10].caught > sweep[100].caught
        and sweep[10].false_alarms > sweep[100].false_alarms
    )
    assert balanced_accuracy_from_counts(sweep[29]) >= 0.58
    for row in sweep.values():
        assert row.accuracy == pytest.approx(
            1 - (row.n_delayed - row.caught + row.false_alarms) / row.n_test
        )


def test_backtest_covers_every_month_except_first(spark, small_dir):
    flights = read_table(small_dir, "train_flights") + read_table(
        small_dir, "test_flights"
    )
    counts = Counter(
        row["flight_id"].split("_")[1][:7]
        for row in flights
        if is_usable(row) and row["flight_id"]
    )
    results = models.monthly_backtest(spark, small_dir).collect()
    assert [(row.test_month, row.n_train, row.n_test) for row in results] == [
        (month, sum(n for m, n in counts.items() if m < month), counts[month])
        for month in sorted(counts)[1:]
    ]
    assert all(balanced_accuracy_from_counts(row) >= 0.55 for row in results)


def test_backtest_does_not_leak_test_month_into_training(spark):
    rows = [
        flight(
            flight_id=f"{carrier}_{day}_{i}",
            carrier=carrier,
            depdelay=90.0 * (carrier == late_carrier),
        )
        for day, late_carrier, n_rows in (
            ("2023-12-31", "AA", 30),
            ("2024-02-01", "UA", 300),
            ("2024-02-30", "UA", 9),
        )
        for carrier in ("AA", "UA")
        for i in range(n_rows)
    ]
    assert_same_rows(
        backtest(make_df(spark, rows, FLIGHT)), [("2024-02", 60, 600, 300, 0, 300, 0.0)]
    )


def test_mean_probability_matches_observed_delay_rate(spark, small_dir):
    pairs = (
        models.delay_probabilities(spark, small_dir)
        .select("label", "probability")
        .dropna(subset="label")
        .collect()
    )
    assert fmean(prob for _, prob in pairs) == pytest.approx(
        fmean(label for label, _ in pairs), abs=0.04
    )
    assert auc(pairs) >= 0.65


def test_predicted_probability_matches_per_carrier_delay_rate(spark):
    rates = {"AA": 0.1, "O'\\": 0.5, "": 0.8}
    rows = [
        flight(carrier=code, depdelay=90.0 * (n < 100 * rate))
        for code, rate in rates.items()
        for n in range(100)
    ]
    predictions = predict_probability(
        make_df(spark, rows, FLIGHT), make_df(spark, rows, FLIGHT)
    )
    assert dict(
        predictions.select("carrier", "probability").collect()
    ) == pytest.approx(rates, abs=0.03)


def test_delay_regression_beats_training_mean_baseline(spark, small_dir):
    train_rows = [
        row for row in read_table(small_dir, "train_flights") if is_complete(row)
    ]
    train_mean = fmean(
        row["depdelay"] for row in train_rows if is_known(row["depdelay"])
    )
    predictions = [
        row
        for row in models.predict_delay_minutes(spark, small_dir).collect()
        if is_known(row.depdelay)
    ]
    mse = fmean((row.depdelay - row.predicted_minutes) ** 2 for row in predictions)
    assert mse < fmean((row.depdelay - train_mean) ** 2 for row in predictions)


@pytest.mark.parametrize(
    ("feature", "minutes"),
    [
        ("carrier", {"AA": 5000.0, "UA": 3000.0}),
        ("carrier", {"AA": 1.7e308, "UA": 1e308}),
        ("dist", {11_000.0: 100.0, 15_000.0: 500.0}),
        ("crselapsedtime", {1300.0: 100.0, 1500.0: 500.0}),
    ],
)
def test_long_delays_and_large_features_are_not_clipped(spark, feature, minutes):
    flights = make_df(
        spark,
        [
            flight(**{feature: value}, depdelay=minutes[value])
            for value in [*minutes] * 50
        ],
        FLIGHT,
    )
    predictions = predict_minutes(flights, flights).select(feature, "predicted_minutes")
    assert dict(predictions.collect()) == pytest.approx(minutes, rel=0.02)


@pytest.mark.parametrize("history_size", [0, 1, 400])
def test_linear_models_score_every_complete_flight(spark, awkward_dir, history_size):
    outliers = [
        flight(dist=1e308, crsdephour=-(2**31), origin="???"),
        flight(crsdeptime=-1e308, depdelay=1e300),
    ]
    train_df = make_df(
        spark,
        (outliers + read_table(awkward_dir, "train_flights"))[:history_size],
        FLIGHT,
    )
    test_rows = outliers + read_table(awkward_dir, "test_flights")
    probs = [
        row.probability
        for row in predict_probability(
            train_df, make_df(spark, test_rows, FLIGHT)
        ).collect()
    ]
    minutes = [
        row.predicted_minutes
        for row in predict_minutes(
            train_df, make_df(spark, test_rows, FLIGHT)
        ).collect()
    ]
    assert len(probs) == len(minutes) == sum(map(is_complete, test_rows))
    assert all(0 <= prob <= 1 for prob in probs) and all(map(is_known, minutes))


def test_experiments_on_empty_tables(spark, empty_dir):
    assert_same_rows(
        models.compare_classifiers(spark, empty_dir).drop("model"),
        [(0, 0, None, None, None)] * 4,
    )
    assert_same_rows(
        models.sampling_fraction_sweep(spark, empty_dir).drop("kept_percent"),
        [(0, 0, 0, 0, None)] * 4,
    )
    assert models.monthly_backtest(spark, empty_dir).count() == 0
