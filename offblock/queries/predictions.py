"""Reports and metrics on the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import prediction_reports as reports
from offblock.operators.views import register_flights, register_predictions
from offblock.queries import sql_fragments as sql
from offblock.sources.catalog import table


def stored_prediction_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted delays overall, by origin and actual class, and in each of the six segments."""
    return reports.prediction_reports(table(spark, data_dir, "scored_flights"))


STORED_PREDICTION_REPORTS_SQL = sql.prediction_reports("scored_flights")


def stored_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, accuracy and the confusion matrix for the stored predictions."""
    return reports.confusion_metrics(table(spark, data_dir, "scored_flights"))


STORED_CONFUSION_METRICS_SQL = """
    SELECT count(*) AS total, count(*) FILTER (label = 0) AS label0, count(*) FILTER (label = 1) AS label1,
           count(*) FILTER (pred_dtree = 0) AS pred0, count(*) FILTER (pred_dtree = 1) AS pred1,
           count(*) FILTER (label = pred_dtree) AS correct, count(*) FILTER (label != pred_dtree) AS wrong,
           correct / nullif(total, 0) AS ratio_correct, wrong / nullif(total, 0) AS ratio_wrong,
           count(*) FILTER (pred_dtree = 0 AND label = 0) / nullif(total, 0) AS truep,
           count(*) FILTER (pred_dtree = 1 AND label = 1) / nullif(total, 0) AS truen,
           count(*) FILTER (pred_dtree = 0 AND label != 0) / nullif(total, 0) AS falsep,
           count(*) FILTER (pred_dtree = 1 AND label != 1) / nullif(total, 0) AS falsen
    FROM scored_flights"""


def confusion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall per segment to find where the stored predictions underperform."""
    return reports.segment_confusion(table(spark, data_dir, "scored_flights"))


CONFUSION_BY_SEGMENT_SQL = """
    SELECT CASE WHEN grouping(origin, dest) = 0 THEN 'route' WHEN grouping(origin) = 0 THEN 'origin'
                WHEN grouping(dest) = 0 THEN 'dest' WHEN grouping(carrier) = 0 THEN 'carrier'
                WHEN grouping(dofw) = 0 THEN 'weekday' ELSE 'hour' END AS report,
           carrier, origin, dest, dofw, crsdephour, count(*) AS n,
           count(*) FILTER (label = 1 AND pred_dtree = 1) AS caught,
           count(*) FILTER (label = 1 AND pred_dtree = 0) AS missed,
           count(*) FILTER (label = 0 AND pred_dtree = 1) AS false_alarms,
           avg((label = pred_dtree)::INT) AS accuracy, avg(label) FILTER (pred_dtree = 1) AS late_precision,
           avg(pred_dtree) FILTER (label = 1) AS late_recall
    FROM scored_flights WHERE label IN (0, 1) AND pred_dtree IN (0, 1)
    GROUP BY GROUPING SETS (carrier, origin, dest, (origin, dest), dofw, crsdephour)"""


def daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stored predictions' accuracy by flight date against a baseline that always predicts on time."""
    return reports.daily_accuracy(table(spark, data_dir, "scored_flights"))


DAILY_MODEL_ACCURACY_SQL = f"""
    WITH dated AS (
        SELECT {sql.parse_iso_date("split_part(flight_id, '_', 2)")} AS fl_date, label,
               if(label IN (0, 1) AND pred_dtree IN (0, 1), (label = pred_dtree)::INT, NULL) AS hit
        FROM scored_flights)
    SELECT fl_date, count(*) AS n_flights, count(hit) AS n_judged, avg(hit) AS accuracy,
           avg(1 - label) FILTER (hit IS NOT NULL) AS baseline,
           sum(sum(hit)) OVER to_date / sum(count(hit)) OVER to_date AS accuracy_to_date
    FROM dated WHERE fl_date IS NOT NULL GROUP BY fl_date WINDOW to_date AS (ORDER BY fl_date)"""


def missed_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the minutes of long delays per origin, split by whether the stored prediction flagged the delay."""
    scored_df = table(spark, data_dir, "scored_flights")
    ontime_df = table(spark, data_dir, "ontime_records")
    return reports.delay_minutes_by_outcome(scored_df, ontime_df)


MISSED_DELAY_MINUTES_SQL = f"""
    WITH delays AS (
        SELECT {sql.ONTIME_KEY} AS flight_id, max(dep_delay_new) AS delay
        FROM ontime_records WHERE {sql.known("dep_delay_new")} GROUP BY ALL)
    SELECT origin, count(*) AS n_flights, count(delay) AS n_matched,
           coalesce(sum(delay) FILTER (delay >= 40 AND pred_dtree = 1), 0) AS caught_minutes,
           coalesce(sum(delay) FILTER (delay >= 40 AND pred_dtree IS DISTINCT FROM 1), 0) AS missed_minutes,
           caught_minutes / nullif(caught_minutes + missed_minutes, 0) AS caught_share
    FROM scored_flights LEFT JOIN delays USING (flight_id) GROUP BY origin"""


def ad_hoc_flight_sql(
    spark: SparkSession, data_dir: str, statement: str | None = None
) -> DataFrame:
    """Register and cache the ``flights`` and ``predictions`` views, then run an ad hoc SQL statement.

    The default statement compares each route's historical and predicted delay rates.
    """
    register_flights(table(spark, data_dir, "train_flights"), cache=True)
    register_predictions(table(spark, data_dir, "scored_flights"), cache=True)
    return spark.sql(statement or _DEFAULT_AD_HOC_QUERY)


_DEFAULT_AD_HOC_QUERY = """
    SELECT origin, dest, count(delayed) AS n_observed, avg(delayed) AS observed_rate,
           count(pred_dtree) AS n_predicted, avg(pred_dtree) AS predicted_rate
    FROM (SELECT origin, dest, delayed, NULL AS pred_dtree FROM flights
          UNION ALL SELECT origin, dest, NULL, pred_dtree FROM predictions)
    GROUP BY origin, dest"""

AD_HOC_FLIGHT_SQL_SQL = f"""
    WITH flights AS (SELECT *, {sql.label_of("depdelay")} AS delayed FROM train_flights),
    predictions AS (FROM scored_flights) {_DEFAULT_AD_HOC_QUERY}"""
