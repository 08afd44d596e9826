"""Tests for CSV and JSON decoding and encoding. The malformed inputs are synthetic."""

import math
from datetime import date

from offblock.schemas import DOUBLE, INT, LINE, ONTIME, SCORED, TEXT, make_schema
from offblock.sources.csv_records import decode_csv
from offblock.sources.json_records import decode_json, encode_json
from tests.building import CSV_HEADER, csv_line, collect_dicts, make_df, ontime, scored
from tests.comparing import assert_same_rows

MINIMAL_SCHEMA = make_schema(flight_id=TEXT, dofw=INT, dist=DOUBLE)
MALFORMED_RESULT = (False, None, None, None)

JSON_CASES = {
    '{"_id":"a","dofW":7,"dist":1700}': (True, "a", 7, 1700.0),
    ' \t{"dist":1.5e3, "_id":" A "}\r\n': (True, " A ", None, 1500.0),
    "{}": (True, None, None, None),
    '{"flight_id":"a","dofw":7,"DIST":1}': (True, None, None, None),
    '{"ops":{"_id":"inner","more":[{"dofW":1}]},"dofW":2}': (True, None, 2, None),
    '{"_id":"a","dofW":17.0,"dist":"n/a"}': (True, "a", None, None),
    '{"dofW":{"dofW":1},"dist":[2],"_id":"after"}': (True, "after", None, None),
    '{"dofW":2147483648,"dist":null}': (True, None, None, None),
    '{"_id":1858}': (True, "1858", None, None),
    '{"_id":18.5}': (True, None, None, None),
    '{"_id":1e999}': (True, None, None, None),
    '{"_id":true}': (True, None, None, None),
    '{"_id":{"a":1}}': (True, None, None, None),
    '{"_id":["a"]}': (True, None, None, None),
    '{"_id":"true"}': (True, "true", None, None),
    '{"_id":"18.5","dist":NaN}': (True, "18.5", None, math.nan),
    '{"_id":"{\\"a\\":1}"}': (True, '{"a":1}', None, None),
    '{"_id":"\\u00c5TL}","dist":"-Infinity"}': (True, "ÅTL}", None, -math.inf),
    '{"_flaw":"x","dofW":1}': (True, None, 1, None),
    '{"dofW":1,"dofW":2,"ops":{}}': (True, None, 2, None),
    '{"dofW":3,"ops":['
    + '{"remark":"fog\\n"},' * 20_000
    + "0]}": (True, None, 3, None),
    '{"_id":NaN}': (True, None, None, None),
    "{'_id':'a'}": MALFORMED_RESULT,
    None: MALFORMED_RESULT,
    "": MALFORMED_RESULT,
    "  ": MALFORMED_RESULT,
    "heartbeat": MALFORMED_RESULT,
    "null": MALFORMED_RESULT,
    '"{}"': MALFORMED_RESULT,
    '[{"_id":"a"}]': MALFORMED_RESULT,
    '{"_id":"a","dofW":7': MALFORMED_RESULT,
    '{"_id":"a","ops":{"x":1}': MALFORMED_RESULT,
    '{"dofW":7,"_id":"a}': MALFORMED_RESULT,
    '{"_id":"a",}': MALFORMED_RESULT,
    '{"_id":"a\tb"}': MALFORMED_RESULT,
    '{"_id":"a"} trailing': MALFORMED_RESULT,
    '{"_id":"a"}}': MALFORMED_RESULT,
    '{"_id":"a"}{"_id":"b"}': MALFORMED_RESULT,
    '{"_id":"a"},{"_id":"b"}': MALFORMED_RESULT,
    '{"_id":"a"}] {}': MALFORMED_RESULT,
    '{"_id":"a"},0] {}': MALFORMED_RESULT,
}


def test_decode_json_rejects_malformed_input_and_nulls_invalid_fields(spark):
    raw_df = make_df(
        spark, [{"text": text} for text in JSON_CASES], make_schema(text=TEXT)
    )
    assert_same_rows(
        decode_json(raw_df, "text", MINIMAL_SCHEMA),
        [(text, *row) for text, row in JSON_CASES.items()],
    )


def test_encode_json_is_compact_ordered_and_omits_nulls(spark):
    row = scored(
        flight_id='Å"\\\n\x1f/\U0001f6eb',
        carrier=None,
        crsarrtime=1e7,
        crselapsedtime=1e-4,
        label=math.nan,
        pred_dtree=-math.inf,
    )
    assert make_df(spark, [row], SCORED).select(encode_json(SCORED)).first()[0] == (
        '{"_id":"Å\\"\\\\\\n\\u001F/\U0001f6eb","dofW":7,"origin":"BOS","dest":"LGA","crsdephour":9,'
        '"crsdeptime":930.0,"crsarrtime":1.0E7,"crselapsedtime":1.0E-4,"label":"NaN","pred_dtree":"-Infinity"}'
    )


def test_json_round_trip(spark):
    df = make_df(
        spark,
        [scored(), scored(flight_id="[1]", origin="", dest="1.5", label=math.inf), {}],
        SCORED,
    )
    encoded_df = df.select(encode_json(SCORED).alias("text"))
    assert_same_rows(decode_json(encoded_df, "text", SCORED).select(*SCORED.names), df)


def decode_csv_lines(spark, *lines):
    return collect_dicts(
        decode_csv(make_df(spark, [{"line_text": line} for line in lines], LINE)).drop(
            *LINE.names
        )
    )


def test_headers_and_blank_lines_are_not_records(spark):
    lines = [
        CSV_HEADER,
        '"DAY_OF_MONTH","X"',
        "",
        "   ",
        "\t",
        "day_of_month",
        "export resumed",
        ",",
    ]
    assert [row["is_record"] for row in decode_csv_lines(spark, *lines)] == [
        False
    ] * 4 + [True] * 4


def test_decode_csv_ignores_any_number_of_extra_fields(spark):
    suffixes = [
        "",
        ",",
        ',"fog, then snow",more',
        "," * 50_000,
        "," + "word, " * 30_000,
    ]
    rows = decode_csv_lines(
        spark, *(csv_line(ontime()) + suffix for suffix in suffixes)
    )
    assert rows == [ontime(is_record=True)] * len(suffixes)


def test_decode_csv_preserves_string_values(spark):
    long_flight_number = "28," * 20_000
    line = csv_line(
        ontime(
            carrier='"a""a"',
            fl_num=f'"{long_flight_number}"',
            origin=" Å\\",
            crs_dep_time='"0935"',
        )
    )
    expected = ontime(
        carrier='a"a',
        fl_num=long_flight_number,
        origin=" Å\\",
        crs_dep_time=935,
        is_record=True,
    )
    assert decode_csv_lines(spark, line) == [expected]


def test_decode_csv_nulls_only_invalid_fields(spark):
    invalid_values = [
        ("fl_date", "2025-02-30"),
        ("fl_date", "2025-2-3"),
        ("fl_date", "01/02/2025"),
        ("fl_date", "2025-01-02T10"),
        ("crs_dep_time", "7:45"),
        ("crs_dep_time", "745.0"),
        ("crs_dep_time", "99999999999"),
        ("distance", "NA"),
        ("distance", "667D"),
        ("carrier", '""'),
    ]
    rows = decode_csv_lines(
        spark, *(csv_line(ontime(**{name: text})) for name, text in invalid_values)
    )
    assert rows == [
        ontime(is_record=True, **{name: None}) for name, _ in invalid_values
    ]


def test_decode_csv_pads_short_lines_with_nulls(spark):
    populated_fields = {
        "day_of_month": 2,
        "day_of_week": 7,
        "fl_date": date(2024, 6, 2),
        "is_record": True,
    }
    assert decode_csv_lines(spark, "02,7,2024-06-02") == [
        dict.fromkeys(ONTIME.names) | populated_fields
    ]
