"""Batch training, evaluation and scoring for delay models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.flights import delay_label
from offblock.jobs import modelling as jobs
from offblock.ml import experiments
from offblock.ml.baseline import predict_from_rates
from offblock.ml.linear import predict_minutes, predict_probability
from offblock.ml.model import ModelStore
from offblock.ml.sampling import filter_trainable
from offblock.ml.training import fit_weighted, tune
from offblock.ml.tree import load_tree, node_report
from offblock.operators.prediction_reports import confusion_metrics, prediction_reports
from offblock.plans.checkpoints import scratch_folder
from offblock.queries import sql_fragments as sql
from offblock.sources.catalog import table, table_path


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set, tune and save the decision tree, and score the test set."""
    train_path = table_path(data_dir, "train_flights")
    test_path = table_path(data_dir, "test_flights")
    return _select_predictions(
        jobs.train_model(spark, train_path, test_path, scratch_folder(spark))
    )


def csv_to_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw CSV exports to a saved delay model and test set predictions."""
    csv_path = table_path(data_dir, "ontime_lines")
    work_dir = scratch_folder(spark)
    return _select_predictions(
        jobs.train_from_exports(
            spark, csv_path, f"{work_dir}/flights", f"{work_dir}/model"
        )
    )


def cross_validate_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree depths 4, 5 and 6 by three-fold cross-validation accuracy and flag the best."""
    return tune(table(spark, data_dir, "train_flights")).trial_table(spark)


def evaluate_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned tree's accuracy and normalized confusion matrix on the unsampled test set."""
    train_df, test_df = _load_train_and_test(spark, data_dir)
    return confusion_metrics(jobs.filter_evaluable(tune(train_df).model.score(test_df)))


def held_out_prediction_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tuned tree's test set predictions by hour, airport, route, weekday and carrier."""
    train_df, test_df = _load_train_and_test(spark, data_dir)
    return prediction_reports(tune(train_df).model.score(test_df))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the nine features in the tuned decision tree."""
    return tune(table(spark, data_dir, "train_flights")).model.importance_table(spark)


def batch_score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to score all eligible archived flights, including cancelled ones."""
    work_dir = scratch_folder(spark)
    ModelStore(spark, f"{work_dir}/model").save(
        tune(table(spark, data_dir, "train_flights")).model
    )
    return jobs.score_archive(
        spark,
        f"{work_dir}/model",
        table_path(data_dir, "ontime_records"),
        f"{work_dir}/scored",
    )


def promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a newly trained model against the supplied tree on live outcomes, and promote the better one."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("train_flights", "flight_messages", "tree_nodes")
    )
    return jobs.promote_if_better(spark, *input_paths, scratch_folder(spark))


def export_portable_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tuned tree as a standard Spark ML pipeline, reload it, and score the test set with both models."""
    (train_df, test_df), work_dir = _load_train_and_test(
        spark, data_dir
    ), scratch_folder(spark)
    model = tune(train_df).model
    ModelStore(spark, f"{work_dir}/model").save(model)
    reloaded_model = PipelineModel.load(
        jobs.export_model(spark, f"{work_dir}/model", f"{work_dir}/portable")
    )
    scored_df = reloaded_model.transform(
        model.score(test_df).dropna(subset="pred_dtree")
    )
    return scored_df.selectExpr(
        "flight_id",
        "label",
        "pred_dtree AS prediction",
        "prediction AS reloaded_prediction",
    )


def fit_delay_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 5 on all valid training flights and return its nodes for inspection."""
    _, nodes = fit_weighted(table(spark, data_dir, "train_flights"))
    return nodes


def score_with_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the supplied tree, including the leaf path for each prediction."""
    tree = load_tree(table(spark, data_dir, "tree_nodes"))
    scored_df = tree.walk(table(spark, data_dir, "test_flights"))
    return scored_df.select(
        "flight_id", delay_label().alias("label"), "leaf_path", "prediction"
    )


SCORE_WITH_SAVED_TREE_SQL = f"""
    {sql.tree_traversal_cte("test_flights")}
    SELECT numbered.flight_id, {sql.label_of("numbered.depdelay")} AS label,
           node_path AS leaf_path, node_class AS prediction
    FROM numbered LEFT JOIN stops USING (row_id)"""


def saved_tree_node_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the supplied tree on the test set, reporting flight count and accuracy per node."""
    tree = load_tree(table(spark, data_dir, "tree_nodes"))
    return node_report(tree, filter_trainable(table(spark, data_dir, "test_flights")))


SAVED_TREE_NODE_REPORT_SQL = f"""
    {sql.tree_traversal_cte("test_flights WHERE depdelay >= 0 AND NOT isnan(depdelay)")}
    SELECT node_path, tree_nodes.node_class, count(row_id) AS n_flights,
           count(*) FILTER (depdelay >= 40) AS n_delayed,
           avg(((depdelay >= 40)::DOUBLE = tree_nodes.node_class)::INT) AS accuracy
    FROM tree_nodes LEFT JOIN walk USING (node_path) GROUP BY ALL"""


def historical_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set using historical delay rates as a baseline for the decision tree."""
    return predict_from_rates(*_load_train_and_test(spark, data_dir))


HISTORICAL_RATE_BASELINE_SQL = f"""
    WITH history AS (SELECT *, depdelay >= 40 AS late FROM train_flights WHERE depdelay BETWEEN 0 AND 'inf'),
    narrow AS (SELECT carrier, origin, crsdephour, [count(*), count(*) FILTER (late)] AS by_carrier
               FROM history GROUP BY ALL HAVING count(*) >= 20),
    middle AS (SELECT origin, crsdephour, [count(*), count(*) FILTER (late)] AS by_origin
               FROM history GROUP BY ALL HAVING count(*) >= 20),
    wide AS (SELECT crsdephour, [count(*), count(*) FILTER (late)] AS by_hour
             FROM history GROUP BY ALL HAVING count(*) >= 20),
    matched AS (
        SELECT *, coalesce(by_carrier, by_origin, by_hour,
                           (SELECT [count(*), count(*) FILTER (late)] FROM history)) AS past
        FROM test_flights LEFT JOIN narrow USING (carrier, origin, crsdephour)
             LEFT JOIN middle USING (origin, crsdephour) LEFT JOIN wide USING (crsdephour))
    SELECT flight_id, {sql.label_of("depdelay")} AS label,
           CASE WHEN by_carrier IS NOT NULL THEN 'carrier_origin_hour'
                WHEN by_origin IS NOT NULL THEN 'origin_hour'
                WHEN by_hour IS NOT NULL THEN 'hour' ELSE 'all' END AS basis,
           past[1] AS n_history, past[2] / nullif(past[1], 0) AS delay_rate,
           (100 * past[2] > 29 * (past[1] - past[2]))::DOUBLE AS prediction
    FROM matched"""


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest, gradient-boosted trees and logistic regression with the decision tree."""
    return experiments.classifier_contest(*_load_train_and_test(spark, data_dir))


def delay_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a calibrated probability of a long delay for each test flight."""
    return predict_probability(*_load_train_and_test(spark, data_dir)).select(
        "flight_id", "label", "probability"
    )


def predict_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's expected departure delay in minutes."""
    return predict_minutes(*_load_train_and_test(spark, data_dir)).select(
        "flight_id", "depdelay", "predicted_minutes"
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: fit the tree on all earlier months and evaluate it on the next."""
    train_df, test_df = _load_train_and_test(spark, data_dir)
    return experiments.backtest(train_df.unionByName(test_df))


def sampling_fraction_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between delay recall and false positives across on-time sampling fractions."""
    return experiments.sweep_sampling_rates(*_load_train_and_test(spark, data_dir))


def _load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "train_flights"), table(
        spark, data_dir, "test_flights"
    )


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "flight_id", "label", F.col("pred_dtree").alias("prediction")
    )
