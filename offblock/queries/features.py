"""Queries for labels, sampling, feature encoding and feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from offblock.defaults import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from offblock.jobs.modelling import write_balanced_sample
from offblock.ml.categories import (
    Vocabulary,
    category_indexes,
    build_feature_arrays,
    find_unseen_categories,
)
from offblock.ml.sampling import with_label
from offblock.operators import feature_stats
from offblock.operators.messages import decode_messages
from offblock.plans.checkpoints import scratch_folder
from offblock.queries import sql_fragments as sql
from offblock.schemas import FLIGHT, only
from offblock.sources.catalog import table, table_path


def label_flights(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Label each training flight as on time or delayed, and flag invalid delay values."""
    flights = with_label(table(spark, data_dir, "train_flights"), strict)
    return flights.select("flight_id", "depdelay", "label", "bad_delay")


LABEL_FLIGHTS_SQL = f"""
    SELECT flight_id, depdelay, {sql.label_of("depdelay")} AS label,
           coalesce(depdelay < 0 OR isnan(depdelay), false) AS bad_delay
    FROM train_flights"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balanced training set from all delayed flights and a 29% sample of on-time flights."""
    return write_balanced_sample(
        spark, table_path(data_dir, "train_flights"), scratch_folder(spark)
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the four categorical features by descending frequency in the training set."""
    return category_indexes(table(spark, data_dir, "train_flights"))


INDEX_CATEGORIES_SQL = f"""
    SELECT feature, category, count(*) AS n,
           (row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) - 1)::INT AS category_index
    FROM {sql.category_values("train_flights")} GROUP BY feature, category"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for the test set, one-hot encoding categories with the training vocabulary."""
    vocabulary = Vocabulary.learn(table(spark, data_dir, "train_flights"))
    return build_feature_arrays(table(spark, data_dir, "test_flights"), vocabulary)


_KNOWN_CATEGORY_LISTS = ", ".join(
    f"(SELECT list(category ORDER BY category_index) FROM indexes WHERE feature = '{name}') AS known_{name}"
    for name in CATEGORICAL_FEATURES
)
_ALL_CATEGORIES_KNOWN = " AND ".join(
    f"list_contains(known_{name}, {name}::VARCHAR)" for name in CATEGORICAL_FEATURES
)
_ONE_HOT = " || ".join(
    f"[(slot = {name}::VARCHAR)::DOUBLE FOR slot IN array_pop_back(known_{name})]"
    for name in CATEGORICAL_FEATURES
)
ASSEMBLE_FEATURES_SQL = f"""
    WITH indexes AS ({INDEX_CATEGORIES_SQL})
    SELECT flight_id, CASE WHEN {sql.HAS_FEATURES} AND {_ALL_CATEGORIES_KNOWN}
                           THEN {_ONE_HOT} || [{", ".join(NUMERIC_FEATURES)}] END AS features
    FROM (SELECT *, {_KNOWN_CATEGORY_LISTS} FROM test_flights)"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carriers, airports and weekdays in test or live flights that are absent from the training set."""
    live_df = decode_messages(
        table(spark, data_dir, "flight_messages"), only(FLIGHT, *CATEGORICAL_FEATURES)
    )
    sources = {
        "test_flights": table(spark, data_dir, "test_flights"),
        "flight_messages": live_df,
    }
    return find_unseen_categories(table(spark, data_dir, "train_flights"), sources)


UNSEEN_CATEGORIES_SQL = f"""
    WITH live AS {sql.FLIGHT_MESSAGES},
    found AS (SELECT 'test_flights' AS source, * FROM {sql.category_values("test_flights")}
              UNION ALL SELECT 'flight_messages', * FROM {sql.category_values("live")})
    SELECT source, feature, category, count(*) AS n
    FROM found ANTI JOIN {sql.category_values("train_flights")} USING (feature, category) GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test sets."""
    return feature_stats.drift(
        table(spark, data_dir, "train_flights"), table(spark, data_dir, "test_flights")
    )


FEATURE_DRIFT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, coalesce(sum(in_train), 0)::BIGINT AS n_train,
           coalesce(sum(in_test), 0)::BIGINT AS n_test,
           {"sum(abs(gap)) / 2" if name in CATEGORICAL_FEATURES else "max(abs(gap_so_far))"} AS drift
    FROM (SELECT *, sum(gap) OVER (ORDER BY {name}) AS gap_so_far
          FROM (SELECT {name}, count(*) FILTER (is_train) AS in_train, count(*) - in_train AS in_test,
                       in_train / nullif(sum(in_train) OVER (), 0) - in_test / nullif(sum(in_test) OVER (), 0)
                           AS gap
                FROM (SELECT *, true AS is_train FROM train_flights UNION ALL SELECT *, false FROM test_flights)
                WHERE {f"{name} IS NOT NULL" if name in CATEGORICAL_FEATURES else f"isfinite({name}::DOUBLE)"}
                GROUP BY {name}))""" for name in FEATURES)


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature by how well its best binary split separates delayed from on-time flights."""
    return feature_stats.find_best_splits(table(spark, data_dir, "train_flights"))
