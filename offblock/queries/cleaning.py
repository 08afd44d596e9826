"""Ingestion, cleaning and key generation for on-time records."""

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs import cleaning as jobs
from offblock.operators.cleaning import funnel_by_file
from offblock.plans.checkpoints import scratch_folder
from offblock.queries import sql_fragments as sql
from offblock.schemas import CLEAN, FLIGHT, KEYED
from offblock.sources.catalog import table, table_path
from offblock.sources.csv_records import decode_csv
from offblock.sources.files import read_ontime, read_written_json


def load_ontime_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table without dropping any record."""
    output_dir = scratch_folder(spark)
    jobs.load_exports(spark, table_path(data_dir, "ontime_lines"), output_dir)
    return read_ontime(spark, output_dir)


LOAD_ONTIME_CSV_SQL = f"SELECT * EXCLUDE (line_id, file_name, line_text, is_record) FROM {sql.CSV_RECORDS}"


def clean_ontime_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV exports to JSON Lines, keeping complete records for in-scope airports and carriers."""
    output_dir = scratch_folder(spark)
    jobs.clean_exports(spark, table_path(data_dir, "ontime_lines"), output_dir)
    return read_written_json(spark, output_dir, CLEAN)


CLEAN_ONTIME_CSV_SQL = f"""
    SELECT day_of_month AS dofm, day_of_week AS dofw, carrier, fl_date::VARCHAR AS fldate, fl_num AS flnum,
           origin, dest, {sql.DEPARTURE_HOUR} AS crsdephour, crs_dep_time AS crsdeptime,
           dep_delay_new AS depdelay, crs_arr_time AS crsarrtime, arr_delay_new AS arrdelay,
           crs_elapsed_time AS crselapsedtime, distance AS dist
    FROM {sql.CSV_RECORDS} WHERE {sql.PASSES_CLEANING}"""


def key_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the composite key to cleaned JSON flights, as required for training and the flight topic."""
    output_dir = scratch_folder(spark)
    jobs.write_keyed_flights(spark, table_path(data_dir, "clean_lines"), output_dir)
    return read_written_json(spark, output_dir, KEYED)


KEY_CLEAN_FLIGHTS_SQL = f"""
    SELECT concat_ws('_', coalesce(carrier, 'null'), coalesce(fldate, 'null'), coalesce(origin, 'null'),
                     coalesce(dest, 'null'), coalesce(flnum, 'null')) AS flight_id,
           dofw, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay,
           crselapsedtime, dist
    FROM {sql.decoded_json("clean_lines", "line_text", CLEAN)} WHERE readable"""


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare archived flights for training or scoring by cleaning, filtering and adding keys in one run."""
    output_dir = scratch_folder(spark)
    jobs.prepare_archive(spark, table_path(data_dir, "ontime_records"), output_dir)
    return read_written_json(spark, output_dir, FLIGHT)


PREPARE_FLIGHTS_SQL = (
    f"SELECT {sql.FLIGHT_COLUMNS} FROM ontime_records WHERE {sql.PASSES_CLEANING}"
)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's raw records and those remaining after the completeness, airport and carrier filters."""
    return funnel_by_file(decode_csv(table(spark, data_dir, "ontime_lines")))


CLEANING_FUNNEL_SQL = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_record) AS n_raw,
           count(*) FILTER ({sql.IS_COMPLETE}) AS n_complete,
           count(*) FILTER ({sql.IS_COMPLETE} AND {sql.IS_ROUTE_IN_SCOPE}) AS n_airports,
           count(*) FILTER ({sql.PASSES_CLEANING}) AS n_kept
    FROM {sql.CSV_LINES} GROUP BY file_name"""


def ontime_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every CSV record that cleaning drops, with its source line and rejection reason."""
    return jobs.quarantine_rejects(
        spark, table_path(data_dir, "ontime_lines"), scratch_folder(spark)
    )


ONTIME_REJECTS_SQL = f"""
    SELECT line_id, file_name,
           CASE WHEN NOT ({sql.IS_COMPLETE}) THEN 'incomplete'
                WHEN NOT {sql.IS_ROUTE_IN_SCOPE} THEN 'airport' ELSE 'carrier' END AS reason,
           nullif(concat_ws(',', {", ".join(f"if({cond}, '{name}', NULL)" for name, cond in sql.IS_MISSING.items())}),
                  '') AS bad_fields,
           line_text
    FROM {sql.CSV_RECORDS} WHERE NOT ({sql.PASSES_CLEANING})"""
