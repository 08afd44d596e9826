"""Pieces of DuckDB SQL that several of the ``*_SQL`` statements share."""

from pyspark.sql.types import StructType

from offblock.defaults import AIRPORTS, CARRIERS, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from offblock.schemas import FLIGHT, JSON_NAMES, ONTIME, SCORED

# The JSON types that a field of each column type accepts.
_JSON_TYPES = {
    "int": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'BIGINT', 'UBIGINT', 'VARCHAR'",
}


def decoded_json(table: str, column: str, schema: StructType) -> str:
    """A subquery with the rows of ``table``, ``readable`` and the fields in its JSON ``column``."""
    fields = []
    for field in schema:
        path = f"'$.{JSON_NAMES.get(field.name, field.name)}'"
        kind = field.dataType.simpleString()
        fields.append(
            f"CASE WHEN json_type(document, {path}) IN ({_JSON_TYPES[kind]}) "
            f"THEN try_cast(json_extract_string(document, {path}) AS {kind}) END AS {field.name}"
        )
    return f"""(
        SELECT * EXCLUDE (document), coalesce(json_type(document) = 'OBJECT', false) AS readable,
               {", ".join(fields)}
        FROM (SELECT *, CASE WHEN json_valid({column}) THEN {column} END AS document FROM {table}))"""


def label_of(delay: str) -> str:
    return f"CASE WHEN {delay} >= 0 AND NOT isnan({delay}) THEN ({delay} >= 40)::DOUBLE END"


def known(delay: str) -> str:
    return f"(isfinite({delay}) AND {delay} >= 0)"


def parse_iso_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def category_values(table: str) -> str:
    """A subquery with a row for each non-null category value of each row of ``table``."""
    selects = (
        f"SELECT '{name}' AS feature, {name}::VARCHAR AS category FROM {table} WHERE {name} IS NOT NULL"
        for name in CATEGORICAL_FEATURES
    )
    return f"({' UNION ALL '.join(selects)})"


def prediction_reports(table: str, by: str = "") -> str:
    """The eight prediction reports on ``table``, each also grouped by the column ``by``, if any."""
    reports = {
        "class": "count(*) AS countp",
        "hour": "crsdephour, count(pred_dtree) AS countp",
        "origin": "origin, count(pred_dtree) AS countp",
        "origin_label": "origin, label, count(pred_dtree) AS countp, count(label) AS countl",
        "dest": "dest, count(pred_dtree) AS countp",
        "route": "origin, dest, count(pred_dtree) AS countp",
        "weekday": "dofw, count(pred_dtree) AS countp",
        "carrier": "carrier, count(pred_dtree) AS countp",
    }
    return " UNION ALL BY NAME ".join(
        f"SELECT '{report}' AS report, pred_dtree, {columns}, {by} FROM {table} GROUP BY ALL"
        for report, columns in reports.items()
    )


def tree_traversal_cte(flights: str) -> str:
    """A WITH clause whose ``walk`` has each row of ``flights`` at every ``node_path`` it reaches."""
    tests = [
        f"WHEN '{name}' THEN w.{name}::VARCHAR = here.category"
        for name in CATEGORICAL_FEATURES
    ]
    tests += [
        f"WHEN '{name}' THEN w.{name} <= here.threshold" for name in NUMERIC_FEATURES
    ]
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {flights}),
        walk AS (
            SELECT numbered.*, node_path, node_class FROM numbered JOIN tree_nodes ON node_path = 'T'
            WHERE {HAS_FEATURES}
            UNION ALL
            SELECT step.* EXCLUDE (wanted), child.node_path, child.node_class
            FROM (
                SELECT w.* EXCLUDE (node_path, node_class),
                       w.node_path || if(CASE here.feature {" ".join(tests)} END, 'L', 'R') AS wanted
                FROM walk w JOIN tree_nodes here ON here.node_path = w.node_path
            ) step JOIN tree_nodes child ON child.node_path = step.wanted),
        stops AS (FROM walk QUALIFY length(node_path) = max(length(node_path)) OVER (PARTITION BY row_id))"""


def _csv_field(position: int, name: str, kind: str) -> str:
    text = f"""nullif(regexp_replace(fields[{position}], '^"(.*)"$', '\\1'), '')"""
    return f"{parse_iso_date(text) if kind == 'date' else f'try_cast({text} AS {kind})'} AS {name}"


HAS_FEATURES = " AND ".join(
    [f"{name} IS NOT NULL" for name in CATEGORICAL_FEATURES]
    + [f"coalesce(isfinite({name}::DOUBLE), false)" for name in NUMERIC_FEATURES]
)

IS_MISSING = {
    field.name: (
        f"coalesce(isnan({field.name}), true)"
        if field.dataType.simpleString() == "double"
        else f"({field.name} IS NULL)"
    )
    for field in ONTIME
}
IS_COMPLETE = f"NOT ({' OR '.join(IS_MISSING.values())})"
IS_ROUTE_IN_SCOPE = f"(origin IN {AIRPORTS} AND dest IN {AIRPORTS})"
PASSES_CLEANING = f"{IS_COMPLETE} AND {IS_ROUTE_IN_SCOPE} AND carrier IN {CARRIERS}"

ONTIME_KEY = (
    "carrier || '_' || fl_date || '_' || origin || '_' || dest || '_' || fl_num"
)
DEPARTURE_HOUR = "floor((crs_dep_time::DOUBLE + 50) / 100)::INT"
FLIGHT_COLUMNS = f"""
    {ONTIME_KEY} AS flight_id, day_of_week AS dofw, carrier, origin, dest, {DEPARTURE_HOUR} AS crsdephour,
    crs_dep_time::DOUBLE AS crsdeptime, dep_delay_new AS depdelay, crs_arr_time::DOUBLE AS crsarrtime,
    arr_delay_new AS arrdelay, crs_elapsed_time AS crselapsedtime, distance AS dist"""
SCORED_COLUMNS = ", ".join(SCORED.names)

_CSV_FIELDS = ", ".join(
    _csv_field(n, f.name, f.dataType.simpleString()) for n, f in enumerate(ONTIME, 1)
)
CSV_LINES = f"""(
    SELECT line_id, file_name, line_text, {_CSV_FIELDS},
           trim(line_text, ' ') != '' AND trim(fields[1], '"') != 'DAY_OF_MONTH' AS is_record
    FROM (SELECT *, regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1) AS fields FROM ontime_lines))"""
CSV_RECORDS = f"(FROM {CSV_LINES} WHERE is_record)"

FLIGHT_MESSAGES = decoded_json("flight_messages", "payload", FLIGHT)
SCORED_MESSAGES = decoded_json("scored_messages", "payload", SCORED)
KEYED_SCORED_MESSAGES = f"(FROM {SCORED_MESSAGES} WHERE flight_id != '')"
IS_LATEST = (
    "row_number() OVER (PARTITION BY flight_id ORDER BY sent_at DESC, msg_id DESC) = 1"
)
BATCH_START = "time_bucket(INTERVAL 2 SECOND, sent_at) AS batch_start"
