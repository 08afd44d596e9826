"""Data quality checks for the archive and the keyed table."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import quality
from offblock.queries import sql_fragments as sql
from offblock.sources.catalog import table


def lowercase_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the carrier and airport codes and count the case variants of each."""
    return quality.count_code_variants(table(spark, data_dir, "ontime_records"))


LOWERCASE_CODES_SQL = """
    SELECT field, lower(spelling) AS code, count(*) AS n_rows, count(DISTINCT spelling) AS n_spellings
    FROM (UNPIVOT ontime_records ON carrier, origin, dest INTO NAME field VALUE spelling) GROUP BY ALL"""


def ontime_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column before cleaning: missing values, distinct values and range."""
    return quality.column_profile(table(spark, data_dir, "ontime_records"))


ONTIME_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
           count(*) FILTER (missing AND gaps = 1) AS n_only_missing,
           count(DISTINCT {name}) FILTER (NOT missing) AS n_distinct,
           min(number) FILTER (NOT missing) AS min_value, max(number) FILTER (NOT missing) AS max_value
    FROM (SELECT {name}, {is_missing} AS missing,
                 if(typeof({name}) IN ('INTEGER', 'DOUBLE'), try_cast({name} AS DOUBLE), NULL) AS number,
                 {" + ".join(f"{cond}::INT" for cond in sql.IS_MISSING.values())} AS gaps
          FROM ontime_records)""" for name, is_missing in sql.IS_MISSING.items())


def ontime_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per carrier, the invalid values that would pass cleaning and reach the model."""
    return quality.count_invalid_values(table(spark, data_dir, "ontime_records"))


ONTIME_CONSISTENCY_CHECK_SQL = """
    SELECT carrier, count(*) AS n_rows,
           count(*) FILTER (day_of_week != isodow(fl_date)) AS bad_weekday,
           count(*) FILTER (day_of_month != day(fl_date)) AS bad_day,
           count(*) FILTER (crs_dep_time < 0 OR crs_dep_time > 2400 OR crs_dep_time % 100 > 59
                            OR crs_arr_time < 0 OR crs_arr_time > 2400 OR crs_arr_time % 100 > 59)
               AS bad_clock,
           count(*) FILTER (dep_delay_new < 0 OR arr_delay_new < 0) AS negative_delay,
           count(*) FILTER (crs_elapsed_time <= 0 OR distance <= 0) AS bad_length,
           count(*) FILTER (origin = dest) AS same_airport
    FROM ontime_records GROUP BY carrier"""


def conflicting_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the archive, whose records would overwrite each other in the keyed table."""
    return quality.conflicting_keys(table(spark, data_dir, "ontime_records"))


CONFLICTING_FLIGHT_KEYS_SQL = f"""
    SELECT {sql.ONTIME_KEY} AS flight_id, count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions,
           min(dep_delay_new) FILTER (NOT isnan(dep_delay_new)) AS min_depdelay,
           max(dep_delay_new) FILTER (NOT isnan(dep_delay_new)) AS max_depdelay
    FROM ontime_records AS whole_row WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING n_rows > 1"""


def distinct_flights_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of keys and flight numbers per origin and overall, to size the keyed table."""
    return quality.distinct_flight_estimates(table(spark, data_dir, "ontime_records"))


def stored_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored flights whose key is malformed or inconsistent with their column values."""
    return quality.find_invalid_keys(table(spark, data_dir, "scored_flights"))


STORED_KEY_AUDIT_SQL = f"""
    SELECT flight_id,
           CASE WHEN len(piece) != 5 OR list_contains(piece, '') THEN 'shape'
                WHEN flight_day IS NULL THEN 'date'
                WHEN piece[1] IS DISTINCT FROM carrier THEN 'carrier'
                WHEN piece[3] IS DISTINCT FROM origin THEN 'origin'
                WHEN piece[4] IS DISTINCT FROM dest THEN 'dest'
                WHEN isodow(flight_day) IS DISTINCT FROM dofw THEN 'weekday' END AS problem
    FROM (SELECT *, string_split(flight_id, '_') AS piece, {sql.parse_iso_date("piece[2]")} AS flight_day
          FROM scored_flights)
    WHERE problem IS NOT NULL"""
