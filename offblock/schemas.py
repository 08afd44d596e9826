"""Explicit schemas for the records exchanged between jobs. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_schema(**fields: DataType) -> StructType:
    """Build a flat schema of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema``, overriding the types of existing fields and appending new ones."""
    return make_schema(**{field.name: field.dataType for field in schema} | fields)


def only(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


# One flight leg from an on-time export, in CSV column order.
ONTIME = make_schema(
    day_of_month=INT,
    day_of_week=INT,
    fl_date=DATE,
    carrier=TEXT,
    fl_num=TEXT,
    origin=TEXT,
    dest=TEXT,
    crs_dep_time=INT,
    dep_delay_new=DOUBLE,
    crs_arr_time=INT,
    arr_delay_new=DOUBLE,
    crs_elapsed_time=DOUBLE,
    distance=DOUBLE,
)

# A cleaned flight leg that has no key yet.
CLEAN = make_schema(
    dofm=INT,
    dofw=INT,
    carrier=TEXT,
    fldate=TEXT,
    flnum=TEXT,
    origin=TEXT,
    dest=TEXT,
    crsdephour=INT,
    crsdeptime=INT,
    depdelay=DOUBLE,
    crsarrtime=INT,
    arrdelay=DOUBLE,
    crselapsedtime=DOUBLE,
    dist=DOUBLE,
)

# A cleaned flight leg with its composite key.
KEYED = make_schema(
    flight_id=TEXT,
    dofw=INT,
    carrier=TEXT,
    origin=TEXT,
    dest=TEXT,
    crsdephour=INT,
    crsdeptime=INT,
    depdelay=DOUBLE,
    crsarrtime=INT,
    arrdelay=DOUBLE,
    crselapsedtime=DOUBLE,
    dist=DOUBLE,
)

# Schema for training data and the flight topic: a keyed leg with its scheduled times as doubles.
FLIGHT = extend_schema(KEYED, crsdeptime=DOUBLE, crsarrtime=DOUBLE)

# A flight enriched with historical delay statistics for its carrier and route.
FLIGHT_WITH_HISTORY = extend_schema(
    FLIGHT, n_history=LONG, delay_rate=DOUBLE, avgdelay=DOUBLE
)

# A flight with its label and prediction: 1.0 delayed, 0.0 on time.
SCORED = make_schema(
    flight_id=TEXT,
    dofw=INT,
    carrier=TEXT,
    origin=TEXT,
    dest=TEXT,
    crsdephour=INT,
    crsdeptime=DOUBLE,
    crsarrtime=DOUBLE,
    crselapsedtime=DOUBLE,
    label=DOUBLE,
    pred_dtree=DOUBLE,
)

# Published by scorers that pick up model updates. Consumers that use SCORED ignore the extra field.
SCORED_BY_VERSION = extend_schema(SCORED, model_version=INT)

LINE = make_schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
MESSAGE = make_schema(msg_id=LONG, shard=INT, sent_at=TIMESTAMP, payload=TEXT)
TREE_NODE = make_schema(
    node_path=TEXT, feature=TEXT, category=TEXT, threshold=DOUBLE, node_class=DOUBLE
)
CATEGORY_COUNT = make_schema(feature=TEXT, category=TEXT, n=LONG)

# Ordering columns for messages about the same flight; the greatest is the latest.
MESSAGE_ORDER = make_schema(sent_at=TIMESTAMP, msg_id=LONG)

# Maps column names to JSON field names where they differ.
JSON_NAMES = {"flight_id": "_id", "dofm": "dofM", "dofw": "dofW"}
