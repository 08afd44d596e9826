"""Tests for sampling, training, tuning, persistence and scoring of the flight delay decision tree."""

import math
from collections import Counter

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from offblock.defaults import (
    CATEGORICAL_FEATURES,
    DEPTHS,
    FEATURES,
    FOLDS,
    MAX_BINS,
    NUMERIC_FEATURES,
    SEED,
)
from offblock.functions.choices import draw
from offblock.ml import tree
from offblock.ml.categories import OneHotEncoding, category_indexes
from offblock.ml.model import ModelStore
from offblock.ml.sampling import in_sample, filter_trainable
from offblock.ml.training import TrainingSettings, fit_weighted, tune
from offblock.ml.tree import Node, Tree, TreeTable, load_tree
from offblock.queries import features, models, streams
from offblock.schemas import FLIGHT
from offblock.sources.catalog import table
from tests.building import collect_dicts, flight, make_df, read_table, write_tables
from tests.by_hand import (
    gini_gain,
    goes_left,
    is_usable,
    label_of,
    mean_recall,
    filter_scorable,
    split_values,
)
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_sql


@pytest.fixture(scope="module")
def train(spark, small_dir):
    return table(spark, small_dir, "train_flights")


@pytest.fixture(scope="module")
def tuned(train):
    return tune(train)


def fit_reference_encoder(flights):
    """Fit a reference pipeline of Spark ML's StringIndexer, OneHotEncoder and VectorAssembler."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("index", "hot")
    )
    stages = [
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *NUMERIC_FEATURES], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(flights)


def test_feature_vectors_match_spark_ml_encoding(train, tuned):
    reference_df = (
        fit_reference_encoder(train)
        .transform(filter_trainable(train))
        .withColumnRenamed("features", "standard")
    )
    encoded_df = OneHotEncoding.of(tuned.model.vocabulary).encode(reference_df)
    assert (
        encoded_df.where(
            ~vector_to_array("features").eqNullSafe(vector_to_array("standard"))
        ).count()
        == 0
    )


def test_stratified_sample_keeps_all_delayed_and_downsamples_on_time_flights(
    spark, small_dir, caplog
):
    caplog.set_level("INFO", "offblock")
    flights = read_table(small_dir, "train_flights")
    sample = collect_dicts(features.stratified_sample(spark, small_dir))
    before = Counter(map(label_of, flights))
    after = Counter(map(label_of, sample))
    assert after[1] == before[1] and after[None] == 0
    assert (
        f"before sampling: {before[0]} on time, {before[1]} delayed; after: {after[0]} on time"
        in caplog.text
    )
    source_rows = Counter(
        repr({name: row[name] for name in row if name != "arrdelay"}) for row in flights
    )
    assert Counter(map(repr, sample)) <= source_rows
    for column in ("carrier", "origin", "dofw"):
        source_counts, sample_counts = (
            Counter(row[column] for row in rows if label_of(row) == 0)
            for rows in (flights, sample)
        )
        assert all(
            abs(sample_counts[value] - 0.29 * n) <= 3 + 2 * math.sqrt(n)
            for value, n in source_counts.items()
        )


def test_tuning_matches_full_grid_search_on_unaggregated_sample(train, tuned):
    fold = draw(FLIGHT.names, FOLDS, SEED, "fold")
    sample_df = fit_reference_encoder(train).transform(
        filter_trainable(train).where(in_sample()).withColumn("fold", fold)
    )
    estimator = DecisionTreeClassifier(maxBins=MAX_BINS)
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(estimator.maxDepth, list(DEPTHS))
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=FOLDS,
        foldCol="fold",
    ).fit(sample_df)
    assert [trial.mean_accuracy for trial in tuned.trials] == pytest.approx(
        cv_model.avgMetrics
    )
    assert tuned.depth == cv_model.bestModel.getMaxDepth()
    assert (
        tuned.model.score(cv_model.transform(sample_df))
        .where("NOT pred_dtree <=> prediction")
        .count()
        == 0
    )

    expected = dict.fromkeys(FEATURES, 0.0)
    importances = cv_model.bestModel.featureImportances.toArray()
    for index, slot in (
        OneHotEncoding.of(tuned.model.vocabulary)
        .meanings(range(len(importances)))
        .items()
    ):
        expected[slot.feature] += importances[index]
    assert tuned.model.importances == pytest.approx(expected)


def test_truncated_deep_tree_matches_shallow_fit(train):
    deep_tree = fit_weighted(train, depth=7)[0].tree
    for depth in (1, 4):
        shallow_model = fit_weighted(train, depth)[0]
        assert deep_tree.cut(depth) == shallow_model.tree
        assert deep_tree.cut(depth).importances() == pytest.approx(
            shallow_model.importances
        )


def test_fold_sizes_are_balanced_and_best_depth_is_selected(spark, tuned):
    trials = tuned.trial_table(spark).collect()
    (selected,) = [trial for trial in trials if trial.chosen]
    assert selected.mean_accuracy == max(trial.mean_accuracy for trial in trials)
    assert all(0.64 < trial.mean_accuracy < 0.85 for trial in trials)
    assert all(
        0.28 < size / sum(selected.fold_rows) < 0.39 for size in selected.fold_rows
    )


def test_model_is_independent_of_partitioning(train, tuned):
    assert tune(train.repartition(7)) == tuned


def test_time_of_day_features_have_high_importance(tuned):
    importances = tuned.model.importances
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["crsdephour"]
        + importances["crsdeptime"]
        + importances["crsarrtime"]
        >= 0.4
    )


def test_held_out_mean_recall_is_better_than_chance(spark, small_dir, tuned):
    scored_df = tuned.model.score(table(spark, small_dir, "test_flights"))
    assert mean_recall(scored_df.select("label", "pred_dtree").collect()) >= 0.58


def test_delay_columns_do_not_leak_into_predictions(spark, small_dir, tuned):
    test_df = table(spark, small_dir, "test_flights")
    masked_df = test_df.withColumns(
        {"depdelay": F.lit(None).cast("double"), "arrdelay": F.lit(500.0)}
    )
    assert_same_rows(
        *(
            tuned.model.score(df).select("flight_id", "pred_dtree")
            for df in (test_df, masked_df)
        )
    )


def test_prediction_is_present_if_and_only_if_flight_is_scorable(spark, awkward_dir):
    test_rows = read_table(awkward_dir, "test_flights")
    scorable_ids = {
        id(row)
        for row in filter_scorable(test_rows, read_table(awkward_dir, "train_flights"))
    }
    result_df = models.train_delay_model(spark, awkward_dir).selectExpr(
        "flight_id", "label", "prediction IN (0, 1)"
    )
    assert_same_rows(
        result_df,
        [
            (row["flight_id"], label_of(row), id(row) in scorable_ids or None)
            for row in test_rows
        ],
    )

    labels = [
        label_of(row) for row in test_rows if id(row) in scorable_ids and is_usable(row)
    ]
    metrics = models.evaluate_delay_model(spark, awkward_dir).first()
    assert (metrics.total, metrics.label1, metrics.correct + metrics.wrong) == (
        len(labels),
        sum(labels),
        len(labels),
    )


def test_held_out_reports_match_prediction_counts(spark, small_dir, tuned):
    scored_df = tuned.model.score(table(spark, small_dir, "test_flights")).dropna(
        subset="pred_dtree"
    )
    route_report_df = models.held_out_prediction_reports(spark, small_dir).where(
        "report = 'route' AND countp > 0"
    )
    group_cols = ["origin", "dest", "pred_dtree"]
    assert_same_rows(
        route_report_df.select(*group_cols, "countp"),
        scored_df.groupBy(group_cols).count(),
    )


def test_learns_exact_splits_on_empty_and_special_character_categories(spark):
    carriers = ["", "O'\\", "O'\\", "O'\\", "AA", "AA", "Å"]
    rows = [
        flight(
            flight_id=str(i), carrier=carrier, depdelay=90.0 * (carrier in ("", "O'\\"))
        )
        for i, carrier in enumerate(carriers * 40)
    ]
    tuning_result = tune(make_df(spark, rows, FLIGHT))
    assert tuning_result.depth == min(DEPTHS) and tuning_result.model.importances[
        "carrier"
    ] == pytest.approx(1)
    assert (
        tuning_result.model.score(make_df(spark, rows, FLIGHT))
        .where("NOT pred_dtree <=> label")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("delays", "prediction"),
    [
        ([], None),
        ([None], 0.0),
        ([90.0], 1.0),
        ([90.0, 91.0, 92.0, 93.0], 1.0),
        ([*map(float, range(30))], 0.0),
    ],
)
def test_empty_or_single_class_training_data_gives_constant_model(
    spark, delays, prediction
):
    model = tune(
        make_df(
            spark,
            [flight(depdelay=delay, dist=delay or 1.0) for delay in delays],
            FLIGHT,
        )
    ).model
    assert set(model.importances.values()) == {0.0}
    assert (
        model.score(make_df(spark, [flight()], FLIGHT)).first().pred_dtree == prediction
    )


def test_weighted_tree_nodes_have_optimal_splits_and_correct_counts(spark, awkward_dir):
    _, nodes_df = fit_weighted(table(spark, awkward_dir, "train_flights"))
    nodes = {node.node_path: node for node in nodes_df.collect()}
    indexes_df = category_indexes(table(spark, awkward_dir, "train_flights"))
    rarest_categories = set(
        indexes_df.groupBy("feature")
        .agg(F.max_by("category", "category_index"))
        .collect()
    )
    assert len(nodes) > 9 and max(map(len, nodes)) <= 6

    stack = [("T", list(filter(is_usable, read_table(awkward_dir, "train_flights"))))]
    while stack:
        path, rows = stack.pop()
        node, n_delayed = nodes.pop(path), sum(map(label_of, rows))
        assert rows and (node.n_delayed, node.n_ontime) == (
            n_delayed,
            len(rows) - n_delayed,
        )
        assert node.node_class == (100 * node.n_delayed > 29 * node.n_ontime)
        if node.feature:
            value = node.threshold if node.category is None else node.category
            splits = {
                (name, candidate)
                for name in FEATURES
                for candidate in split_values(rows, name)
            } - rarest_categories
            best_gain = max(
                gini_gain(rows, *split, on_time_weight=0.29) for split in splits
            )
            assert gini_gain(
                rows, node.feature, value, on_time_weight=0.29
            ) == pytest.approx(best_gain)
            for side, is_left in (("L", True), ("R", False)):
                stack.append(
                    (
                        path + side,
                        [
                            row
                            for row in rows
                            if goes_left(row, node.feature, value) == is_left
                        ],
                    )
                )
    assert not nodes


def test_model_store_saves_and_loads_model_versions(spark, tmp_path, tuned):
    store = ModelStore(spark, tmp_path / "model")
    previous_model = tune(make_df(spark, [flight(carrier="Å")], FLIGHT)).model
    with pytest.raises(FileNotFoundError):
        store.load()
    store.save(previous_model)
    store.save(tuned.model)
    with pytest.raises(ValueError, match="can score no flight"):
        store.save(tune(make_df(spark, [], FLIGHT)).model)
    assert (store.current_version(), store.load(), store.load(1)) == (
        2,
        tuned.model,
        previous_model,
    )
    assert_same_rows(
        store.load().vocabulary.counts.rows, tuned.model.vocabulary.counts.rows
    )


@pytest.mark.parametrize(
    "nonsense",
    [{"folds": 1}, {"depths": ()}, {"depths": (4, 99)}, {"on_time_percent": 0}],
)
def test_rejects_invalid_training_settings(nonsense):
    with pytest.raises(ValueError):
        TrainingSettings(**nonsense)


def test_traverses_very_deep_user_supplied_tree(spark):
    nodes = {
        "T" + "L" * depth: Node("dist", None, 1000.0 - depth, depth % 2)
        for depth in range(600)
    }
    scored_df = Tree(nodes).walk(
        make_df(spark, [flight(dist=dist) for dist in (2000.0, 699.5, 1.0)], FLIGHT)
    )
    assert [
        (len(row.leaf_path) - 1, row.prediction) for row in scored_df.collect()
    ] == [(0, 0), (301, 1), (599, 1)]


def test_tree_without_root_predicts_null(spark):
    scored_row = (
        Tree({"TL": Node(node_class=1.0)})
        .walk(make_df(spark, [flight()], FLIGHT))
        .first()
    )
    assert (scored_row.leaf_path, scored_row.prediction) == (None, None)


@pytest.mark.parametrize(
    "query", [models.train_delay_model, streams.stream_score_flights]
)
def test_high_cardinality_in_unusable_rows_does_not_change_predictions(
    spark, small_dir, tmp_path, query
):
    tables = {
        name: read_table(small_dir, name)
        for name in ("train_flights", "test_flights", "flight_messages")
    }
    tables["train_flights"] += [{"origin": f"stray {i}"} for i in range(150_000)]
    assert_same_rows(
        query(spark, write_tables(tmp_path, **tables)), query(spark, small_dir)
    )


def test_categories_from_unusable_rows_remain_in_vocabulary_and_feature_vector(
    spark, tmp_path
):
    train_rows = [flight(), flight(), *({"origin": f"stray {i}"} for i in range(3))]
    data_dir = write_tables(
        tmp_path, train_flights=train_rows, test_flights=[flight(origin="stray 1")]
    )
    assert models.train_delay_model(spark, data_dir).first().prediction == 0
    assert features.assemble_features(spark, data_dir).first().features[:-5] == [
        0,
        0,
        1,
    ]


def test_predictions_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward_dir, request
):
    expected = models.train_delay_model(spark, awkward_dir).collect()
    request.getfixturevalue("tight_limits")
    assert_same_rows(models.train_delay_model(spark, awkward_dir), expected)


def test_large_tree_uses_join_based_traversal(spark):
    def generate_balanced_nodes(path, low, high):
        middle = (low + high) // 2
        yield path, Node("dist", None, middle - 0.5, low % 2)
        if high - low > 1:
            yield from (
                *generate_balanced_nodes(path + "L", low, middle),
                *generate_balanced_nodes(path + "R", middle, high),
            )

    large_tree = load_tree(
        Tree(dict(generate_balanced_nodes("T", 0, 8192))).to_table(spark)
    )
    scored_rows = large_tree.walk(
        make_df(
            spark, [flight(dist=float(dist)) for dist in range(0, 8192, 37)], FLIGHT
        )
    ).collect()
    assert isinstance(large_tree, TreeTable) and large_tree.nodes.n_rows == 16_383
    for row in scored_rows:
        branches = f"{int(row.dist):013b}".replace("0", "L").replace("1", "R")
        assert (row.leaf_path, row.prediction) == (f"T{branches}", row.dist % 2)


@pytest.mark.parametrize(
    "query",
    [
        models.score_with_saved_tree,
        models.saved_tree_node_report,
        streams.stream_score_and_store,
    ],
)
def test_join_based_traversal_matches_reference_sql(
    spark, awkward_dir, monkeypatch, tight_limits, query
):
    monkeypatch.setattr(tree, "INLINE_NODES", 2)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_reference_sql(query))


def test_supports_spark_max_tree_depth(spark):
    rows = [flight(dist=float(dist), depdelay=90.0 * (dist % 2)) for dist in range(18)]
    model, _ = fit_weighted(
        make_df(spark, rows, FLIGHT),
        depth=max(TrainingSettings(depths=(30,)).depths),
        on_time_percent=100,
    )
    assert max(map(len, model.tree.nodes)) > 14
    assert (
        model.score(make_df(spark, rows, FLIGHT)).where("pred_dtree != label").isEmpty()
    )
