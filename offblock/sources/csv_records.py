"""Parsing of on-time CSV exports.

Exports are often concatenated, so a header can appear on any line, and they contain trailing commas
and free-text remarks. Lines are therefore read as text and parsed by position with ``from_csv``,
which also preserves the raw line for quarantining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from offblock.functions.flights import parse_iso_date
from offblock.schemas import DATE, DOUBLE, ONTIME, TEXT, make_schema

_STRING_SCHEMA = make_schema(**dict.fromkeys(ONTIME.names, TEXT))
_FIRST_FIELD = ONTIME.names[0]

# The CSV parser fails the task if a line has more fields than this.
_MAX_FIELDS = 1024
_TRUNCATE_FIELDS_PATTERN = rf'(?s)^((?:(?:"[^"]*+")*+[^,]*+,){{{len(ONTIME)}}}).*'
_OPTIONS = {"escape": '"', "maxColumns": str(_MAX_FIELDS)}

# A cast alone would also accept Java numeric literals, such as 667D and 0x1p3.
_DECIMAL_PATTERN = (
    r"^(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:NaN|[+-]?Inf(?:inity)?))\z"
)


def decode_csv(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``is_record`` and the 13 typed on-time columns.

    Blank lines and headers are not records. A missing, empty or malformed field becomes null
    without affecting the others; fields after the thirteenth are ignored.
    """
    line = F.col("line_text")
    truncated_line = F.regexp_replace(line, _TRUNCATE_FIELDS_PATTERN, "$1")
    parsable_line = F.when(F.octet_length(line) < _MAX_FIELDS, line).otherwise(
        truncated_line
    )
    is_record = (F.trim(line) != "") & ~F.col(f"_csv.{_FIRST_FIELD}").eqNullSafe(
        _FIRST_FIELD.upper()
    )
    typed_fields = F.struct(is_record.alias("is_record"), *map(_cast_field, ONTIME))
    # Generators block predicate pushdown, which would reparse the line for each field that a later filter uses.
    parsed = lines.withColumn(
        "_csv",
        F.explode(F.array(F.from_csv(parsable_line, _STRING_SCHEMA.toDDL(), _OPTIONS))),
    )
    return parsed.select(*lines.columns, F.inline(F.array(typed_fields)))


def csv_records(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into records, dropping headers and blank lines."""
    return decode_csv(lines).where("is_record").drop("is_record")


def _cast_field(field: StructField) -> Column:
    value_sql = f"_csv.{field.name}"
    if field.dataType == DATE:
        return parse_iso_date(F.col(value_sql)).alias(field.name)
    if field.dataType == DOUBLE:
        value_sql = f"if({value_sql} RLIKE r'{_DECIMAL_PATTERN}', {value_sql}, NULL)"
    return F.expr(
        f"try_cast({value_sql} AS {field.dataType.simpleString()}) AS {field.name}"
    )
