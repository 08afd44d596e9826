"""Clean raw on-time records and add flight keys. Only the per-file funnel requires a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.defaults import AIRPORTS, CARRIERS
from offblock.functions.choices import first_matching_condition
from offblock.functions.flights import departure_hour, flight_key
from offblock.schemas import CLEAN, DOUBLE, FLIGHT, KEYED, ONTIME

# Short names for the on-time columns that are renamed during cleaning.
SHORT_NAMES = {
    "day_of_month": "dofm",
    "day_of_week": "dofw",
    "fl_date": "fldate",
    "fl_num": "flnum",
    "crs_dep_time": "crsdeptime",
    "dep_delay_new": "depdelay",
    "crs_arr_time": "crsarrtime",
    "arr_delay_new": "arrdelay",
    "crs_elapsed_time": "crselapsedtime",
    "distance": "dist",
}

# The SQL predicate that detects a missing value in each on-time column. Empty strings do not count as missing.
MISSING_PREDICATES = {
    field.name: f"({field.name} IS NULL"
    + (f" OR isnan({field.name}))" if field.dataType == DOUBLE else ")")
    for field in ONTIME
}


def is_complete() -> Column:
    """Return a predicate that is true if none of the 13 on-time columns is null or NaN."""
    return ~F.expr(" OR ".join(MISSING_PREDICATES.values()))


@dataclass(frozen=True)
class Scope:
    """The airports and carriers to retain during cleaning. Codes must match exactly."""

    airports: Sequence[str] = AIRPORTS
    carriers: Sequence[str] = CARRIERS

    def has_route(self) -> Column:
        return F.col("origin").isin(*self.airports) & F.col("dest").isin(*self.airports)

    def has_carrier(self) -> Column:
        return F.col("carrier").isin(*self.carriers)

    def keeps(self) -> Column:
        return self.has_route() & self.has_carrier() & is_complete()

    def funnel(self) -> list[Column]:
        """Return aggregates that count the records remaining after each cleaning step."""
        complete = is_complete()
        on_route = complete & self.has_route()
        return [
            F.count_if(complete).alias("n_complete"),
            F.count_if(on_route).alias("n_airports"),
            F.count_if(on_route & self.has_carrier()).alias("n_kept"),
        ]


DEFAULT_SCOPE = Scope()


def clean(
    records: DataFrame, scope: Scope = DEFAULT_SCOPE, carry: Sequence[str] = ()
) -> DataFrame:
    """Keep complete records within ``scope``, apply the short column names and add the departure hour.

    Columns named in ``carry`` are passed through.
    """
    renamed = records.where(scope.keeps()).withColumnsRenamed(SHORT_NAMES)
    derived_cols = {
        "fldate": F.col("fldate").cast("string"),
        "crsdephour": departure_hour("crsdeptime"),
    }
    return renamed.withColumns(derived_cols).select(*CLEAN.names, *carry)


def add_key(cleaned: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Replace the date and flight number of cleaned records with the composite key ``flight_id``."""
    key = flight_key("carrier", "fldate", "origin", "dest", "flnum")
    return cleaned.withColumn("flight_id", key).select(*KEYED.names, *carry)


def to_flights(
    records: DataFrame, scope: Scope = DEFAULT_SCOPE, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean on-time records, add the flight key and cast to the schema used for training and scoring."""
    keyed = add_key(clean(records, scope, carry), carry)
    return keyed.withColumns(
        {f.name: F.col(f.name).cast(f.dataType) for f in FLIGHT if f != KEYED[f.name]}
    )


def funnel_by_file(decoded_lines: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count the lines, raw records and records remaining after each cleaning step, per export file."""
    return decoded_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if("is_record").alias("n_raw"),
        *scope.funnel(),
    )


def rejects(records: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the source line of each rejected record, with the first matching rejection reason."""
    incomplete = ~is_complete()
    reason = first_matching_condition(
        {
            "incomplete": incomplete,
            "airport": ~scope.has_route(),
            "carrier": ~scope.has_carrier(),
        }
    )
    missing_fields = (
        F.expr(f"if({predicate}, '{name}', NULL)")
        for name, predicate in MISSING_PREDICATES.items()
    )
    return records.select(
        "line_id",
        "file_name",
        reason.alias("reason"),
        F.when(incomplete, F.concat_ws(",", *missing_fields)).alias("bad_fields"),
        "line_text",
    ).where(F.col("reason").isNotNull())
