"""Column expressions for flight delays, dates and times, keys and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.defaults import CATEGORICAL_FEATURES, DELAY_MINUTES, NUMERIC_FEATURES
from offblock.functions.numbers import is_at_least, is_finite_at_least

KEY_SEPARATOR = "_"

# Columns that form the composite key of an on-time record, in key order.
ONTIME_KEY = ("carrier", "fl_date", "origin", "dest", "fl_num")

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def is_known_delay(col_name: str) -> Column:
    """Return true if the delay is finite and non-negative, and therefore safe to average."""
    return is_finite_at_least(col_name, 0)


def is_delayed(col_name: str) -> Column:
    """Return true if the delay is at or above the delay threshold."""
    return is_at_least(col_name, DELAY_MINUTES)


def delay_label(col_name: str = "depdelay") -> Column:
    """Return 1.0 if delayed, 0.0 if on time, or null if the delay is null, NaN or negative."""
    return F.when(
        is_at_least(col_name, 0), (F.col(col_name) >= DELAY_MINUTES).cast("double")
    )


def departure_hour(col_name: str) -> Column:
    """Convert an ``hhmm`` time to an hour, rounding up from minute 50: 1249 gives 12, 2350 gives 24."""
    return F.floor(F.col(col_name) / 100 + 0.5).cast("int")


def flight_key(*key_columns: str) -> Column:
    """Concatenate the given columns into a composite flight key. Nulls become the string ``null``."""
    return F.array_join(
        F.array(*(F.col(name).cast("string") for name in key_columns)),
        KEY_SEPARATOR,
        "null",
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null for anything else."""
    return F.when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def extract_key_date(col_name: str = "flight_id") -> Column:
    """Extract the flight date from a key, or return null if its second component is not a valid date."""
    key_date_pattern = rf"^[^{KEY_SEPARATOR}]*+{KEY_SEPARATOR}({_ISO_DATE_PATTERN})(?:{KEY_SEPARATOR}|\z)"
    return F.regexp_extract(col_name, key_date_pattern, 1).try_cast("date")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def has_features() -> Column:
    """Return true if none of the nine features is null, NaN or infinite. The result is never null."""
    not_null_checks = [
        f"{name} IS NOT NULL" for name in CATEGORICAL_FEATURES + NUMERIC_FEATURES
    ]
    finite_checks = [
        f"abs(double({name})) < double('Infinity')" for name in NUMERIC_FEATURES
    ]
    return F.expr(" AND ".join(not_null_checks + finite_checks))


def is_key_missing() -> Column:
    """Return true if the key is null or empty, in which case the record cannot be stored."""
    return F.col("flight_id").isNull() | (F.col("flight_id") == "")
