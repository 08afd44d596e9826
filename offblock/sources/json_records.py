"""JSON decoding and encoding for flat records.

A string is *readable* if it is exactly one JSON object. Field names are case-sensitive, unknown
fields are ignored, and a field that is missing or has the wrong JSON type is null.

``from_json`` is more lenient in two ways: it ignores trailing content after the first object, and it
coerces any value to a string for a string field. Both cases are validated here, but only on the few
rows that could be affected, so that a typical record is parsed once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offblock.functions.literals import sql_literal
from offblock.schemas import DOUBLE, JSON_NAMES, TEXT, make_schema

_CORRUPT_RECORD_COL = "_flaw"
_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
    "allowSingleQuotes": "false",
}

# Matches an object, array, boolean or float that ``from_json`` has coerced to a string.
_MAYBE_NON_STRING_PATTERN = r'^(?:[\[{"]|true\z|false\z|-?\d+[.eE])'

# Rejects single quotes and control characters in strings, which ``json_array_length`` does not check.
_OBJECT_WITH_VALID_STRINGS_PATTERN = (
    r'^\s*+\{(?:[^"\x27]++|"(?:[^"\\\x00-\x1f]++|\\[^\x27])*+")*+\z'
)


def decode_json(rows: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse ``column``, adding ``readable`` and the fields of ``schema``, which are all null for malformed JSON."""
    parse_schema = json_schema(schema).add(_CORRUPT_RECORD_COL, TEXT)
    # A generator blocks predicate pushdown, which would reparse the JSON for each field that a later filter uses.
    parsed = rows.withColumn(
        "_json", F.explode(F.array(F.from_json(column, parse_schema, _OPTIONS)))
    )
    validated = parsed.withColumn(
        "readable", F.explode(F.array(_is_single_json_object(column)))
    )
    return validated.selectExpr(
        *rows.columns, "readable", *(_field_sql(column, field) for field in schema)
    )


def encode_json(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as a compact JSON object, in schema order and omitting nulls."""
    struct_args = ", ".join(
        f"{sql_literal(_json_name(name))}, `{name}`" for name in schema.names
    )
    return F.to_json(
        F.expr(f"named_struct({struct_args})"), {"ignoreNullFields": "true"}
    )


def encode_shortest_json(schema: StructType) -> Column:
    """Serialize like ``encode_json``, using the shortest round-trip representation of each double.

    Before version 19, Java formats some doubles in scientific notation with too many digits, such as
    2E23 as 1.9999999999999998E23. The correction is evaluated only for rows that use scientific notation.
    """
    double_columns = [field.name for field in schema if field.dataType == DOUBLE]
    default_json = shortest_json = encode_json(schema)
    for name in double_columns:
        key_prefix = F.lit(f'"{_json_name(name)}":')
        text = F.col(name).cast("string")
        shortest_json = F.replace(
            shortest_json,
            F.concat_ws("", key_prefix, text),
            F.concat_ws("", key_prefix, _shortest_round_trip_text(name)),
        )
    has_exponent = (
        f"abs({name}) >= 1e7 OR (abs({name}) < 1e-3 AND {name} != 0)"
        for name in double_columns
    )
    return F.when(
        F.expr(" OR ".join(["false", *has_exponent])), shortest_json
    ).otherwise(default_json)


def json_schema(schema: StructType) -> StructType:
    """Return ``schema`` with its fields renamed to their JSON names."""
    return make_schema(**{_json_name(field.name): field.dataType for field in schema})


def _json_name(column: str) -> str:
    return JSON_NAMES.get(column, column)


def _shortest_round_trip_text(column: str) -> Column:
    """Format a double using the first rounding that round-trips. Up to 15 digits, only round-to-nearest can."""
    text = f"string({column})"
    decimal_mantissa = f"try_cast(substring_index({text}, 'E', 1) AS decimal(24, 22))"
    roundings = [
        ("round", 14),
        ("round", 15),
        ("floor", 15),
        ("ceil", 15),
        ("round", 16),
    ]
    mantissas = ", ".join(
        f"string({round_fn}({decimal_mantissa}, {scale}))"
        for round_fn, scale in roundings
    )
    exponent = f"try_cast(substring_index({text}, 'E', -1) AS int)"
    formatted = rf"""if(
        mantissa RLIKE '^-?10',
        substring_index(mantissa, '0', 1) || '.0E' || ({exponent} + 1),
        regexp_replace(mantissa, r'(?<=\d)0+$', '') || 'E' || {exponent})"""
    candidates = f"transform(array({mantissas}), mantissa -> {formatted})"
    return F.expr(
        f"coalesce(get(filter({candidates}, shorter -> double(shorter) = {column}), 0), {text})"
    )


def _strict_json(column: str) -> str:
    """Build SQL that replaces NaN and Infinity with null: ``from_json`` accepts them unquoted, but the checks do not."""
    return f"regexp_replace({column}, 'NaN|[+-]?Infinity', 'null')"


def _is_single_json_object(column: str) -> Column:
    # If parsing succeeded and the first closing brace is the last character, there is no trailing content.
    up_to_brace = f"substring_index({column}, '}}', 1)"
    fast_check = f"_json.{_CORRUPT_RECORD_COL} IS NULL AND octet_length({up_to_brace}) + 1 = octet_length({column})"
    # Wrapped in an array, a single JSON value gives length 1, or length 2 with another element appended.
    array_prefix = f"'[' || {_strict_json(column)}"
    is_single_value = f"json_array_length({array_prefix} || ']') <=> 1 AND json_array_length({array_prefix} || ',0]') <=> 2"
    full_check = (
        f"{column} RLIKE r'{_OBJECT_WITH_VALID_STRINGS_PATTERN}' AND {is_single_value}"
    )
    return F.expr(
        f"CASE WHEN _json IS NULL THEN false WHEN {fast_check} THEN true ELSE {full_check} END"
    )


def _field_sql(column: str, field: StructField) -> str:
    json_key = _json_name(field.name)
    value = f"_json.{json_key}"
    type_checks = ["true"]
    if field.dataType == TEXT:
        # Cheapest check first: codes and keys start with an uppercase letter, which no non-string JSON value does.
        type_checks = [
            f"{value} >= 'A' AND {value} < '['",
            f"{value} NOT RLIKE r'{_MAYBE_NON_STRING_PATTERN}'",
            f"schema_of_variant(variant_get(try_parse_json({_strict_json(column)}), '$.{json_key}')) = 'STRING'",
        ]
    # With OR instead of CASE, subexpression elimination would hoist the fields' shared parse and run it on every row.
    when_clauses = " ".join(f"WHEN {check} THEN {value}" for check in type_checks)
    return f"CASE WHEN NOT readable OR {value} IS NULL THEN NULL {when_clauses} END AS {field.name}"
