"""Batch jobs for sampling flights, training the delay model and scoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offblock.defaults import FEATURES, ON_TIME_PERCENT, SEED
from offblock.functions.flights import departure_hour, is_key_missing
from offblock.jobs.cleaning import counted_funnel
from offblock.ml.model import ModelStore, load_model
from offblock.ml.portable import to_pipeline
from offblock.ml.sampling import in_sample, filter_labelled, log_class_counts
from offblock.ml.training import DEFAULT_SETTINGS, TrainingSettings, tune
from offblock.operators.cleaning import DEFAULT_SCOPE, SHORT_NAMES, Scope, to_flights
from offblock.operators.messages import decode_messages
from offblock.operators.prediction_reports import (
    confusion_metrics,
    prediction_counts,
    pre_aggregate_counts,
)
from offblock.plans.checkpoints import cached, materialize
from offblock.plans.grouping import latest_per_key
from offblock.schemas import FLIGHT, MESSAGE_ORDER
from offblock.sources.csv_records import csv_records
from offblock.sources.files import json_writer, read_flights, read_lines, read_ontime
from offblock.sources.storage import Location, Versions
from offblock.sources.topics import read_topics

log = logging.getLogger(__name__)

TRAINING_MONTHS = (1, 2)


def write_balanced_sample(
    spark: SparkSession,
    flights: str,
    output: str,
    on_time_percent: int = ON_TIME_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Write all delayed flights and a downsampled set of on-time flights to a table, and return it.

    The arrival delay is dropped to prevent label leakage.
    """
    observation = Observation()
    is_on_time = F.col("label") == 0
    is_sampled = in_sample(on_time_percent, seed)
    class_conditions = {
        "on_time": is_on_time,
        "delayed": ~is_on_time,
        "on_time_kept": is_on_time & is_sampled,
    }
    sample_df = (
        filter_labelled(read_flights(spark, flights))
        .observe(
            observation,
            *(
                F.count_if(condition).alias(name)
                for name, condition in class_conditions.items()
            ),
        )
        .where(is_sampled)
        .drop("arrdelay", "label")
    )
    output_location = Location(spark, output)
    output_location.write_parquet(sample_df)
    log_class_counts(**observation.get)
    return output_location.read_parquet(sample_df.schema)


def train_model(
    spark: SparkSession,
    train: str,
    test: str,
    model: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune the decision tree, evaluate it on the test set and save it as the current version of ``model``.

    Predicted class counts are saved with the model as the ``test_predictions`` report. Returns
    the test flights with ``label`` and ``pred_dtree`` columns.
    """
    test_df = read_flights(spark, test)
    tuning_result = tune(read_flights(spark, train), settings)
    scored_df = tuning_result.model.score(test_df)
    with cached(pre_aggregate_counts(scored_df)) as counts_df:
        log.info(
            "on the test flights: %s",
            confusion_metrics(filter_evaluable(counts_df)).first().asDict(),
        )
        ModelStore(spark, model).save(
            tuning_result.model, test_predictions=prediction_counts(counts_df)
        )
    return scored_df


def filter_evaluable(scored: DataFrame) -> DataFrame:
    """Keep scored flights that have both a label and a prediction."""
    return scored.dropna(subset=["label", "pred_dtree"])


def train_from_exports(
    spark: SparkSession,
    exports: str,
    work: str,
    model: str,
    training_months: Sequence[int] = TRAINING_MONTHS,
    scope: Scope = DEFAULT_SCOPE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model from CSV exports, training on ``training_months`` and testing on the other months.

    Each run writes both splits as JSON lines to a new version under ``work`` and trains from there,
    so a rerun never conflicts with the output of an interrupted run. Returns the scored test flights.
    """
    version = Versions(Location(spark, work)).following()
    split = F.when(F.month("fl_date").isin(*training_months), "train").otherwise("test")
    with version.staged() as staging, counted_funnel(
        csv_records(read_lines(spark, exports)), scope
    ) as (raw_df, _):
        flights_df = to_flights(raw_df.withColumn("role", split), scope, carry=["role"])
        json_writer(flights_df).partitionBy("role").save(staging.path)
        for partition_dir in ("role=train", "role=test"):
            (staging / partition_dir).make_folder()
    return train_model(
        spark,
        (version / "role=train").path,
        (version / "role=test").path,
        model,
        settings,
    )


def score_archive(
    spark: SparkSession, model: str, archive: str, output: str
) -> DataFrame:
    """Write and return a table of predictions for every on-time record that the saved model can score.

    Predictions do not require observed delays, so cancelled flights are also scored.
    """
    flights_df = read_ontime(spark, archive).withColumnsRenamed(SHORT_NAMES)
    scored_df = (
        ModelStore(spark, model)
        .load()
        .score(flights_df.withColumn("crsdephour", departure_hour("crsdeptime")))
    )
    observation = Observation()
    is_unscorable = F.col("pred_dtree").isNull()
    predictions_df = (
        scored_df.observe(
            observation,
            F.count("*").alias("n_records"),
            F.count_if(is_unscorable).alias("n_unscorable"),
        )
        .where(~is_unscorable)
        .selectExpr(
            "fldate AS fl_date",
            "carrier",
            "flnum AS fl_num",
            "origin",
            "dest",
            "label",
            "pred_dtree AS prediction",
        )
    )
    output_location = Location(spark, output)
    output_location.write_parquet(predictions_df)
    log.info("scored %s: %s", archive, observation.get)
    return output_location.read_parquet(predictions_df.schema)


def promote_if_better(
    spark: SparkSession,
    train: str,
    topics: str,
    serving: str,
    output: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a candidate and promote it if it outperforms the ``serving`` model on the outcomes in ``topics``.

    The better model is saved as the current version of ``output``, with the ``contest`` report; ties keep the
    serving model. The candidate is saved under ``<output>/candidates`` regardless of promotion. Returns the
    latest outcome of each flight, if the candidate can score it, with both predictions and a ``promoted`` flag.
    """
    serving_model = load_model(spark, serving)
    candidate_model = tune(read_flights(spark, train), settings).model
    if not candidate_model.vocabulary.lacks_a_feature():
        ModelStore(spark, f"{output}/candidates").save(candidate_model)

    labelled_df = filter_labelled(
        decode_messages(read_topics(spark, topics), FLIGHT).where(~is_key_missing())
    )
    order_by = MESSAGE_ORDER.names
    latest_df = latest_per_key(
        labelled_df.select("flight_id", "label", *FEATURES, *order_by),
        ["flight_id"],
        order_by,
    )
    for name, model in {"serving": serving_model, "candidate": candidate_model}.items():
        latest_df = (
            model.predict(latest_df)
            .withColumnRenamed("pred_dtree", f"{name}_pred")
            .drop("unseen")
        )
    scorable_df = latest_df.dropna(subset="candidate_pred")
    eval_df = materialize(
        scorable_df.select("flight_id", "label", "serving_pred", "candidate_pred")
    )

    def compute_metrics(name: str) -> DataFrame:
        return confusion_metrics(
            eval_df.withColumnRenamed(f"{name}_pred", "pred_dtree")
        ).withColumn("model", F.lit(name))

    with cached(
        compute_metrics("serving").union(compute_metrics("candidate"))
    ) as comparison_df:
        metrics_by_model = {row.model: row.asDict() for row in comparison_df.collect()}
        is_promoted = (
            metrics_by_model["candidate"]["correct"]
            > metrics_by_model["serving"]["correct"]
        )
        log.info(
            "the candidate is %s: %s",
            "promoted" if is_promoted else "not promoted",
            metrics_by_model,
        )
        ModelStore(spark, output).save(
            candidate_model if is_promoted else serving_model, contest=comparison_df
        )
    return eval_df.withColumn("promoted", F.lit(is_promoted))


def export_model(spark: SparkSession, model: str, output: str) -> str:
    """Save a model as a Spark ML ``PipelineModel`` in a new version under ``output`` and return its path."""
    version = Versions(Location(spark, output)).following()
    with version.staged() as staging:
        to_pipeline(spark, load_model(spark, model)).write().session(spark).save(
            staging.path
        )
    return version.path
