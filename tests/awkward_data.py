"""Small tables dense with odd rows, made up and deliberately corrupted for the tests.

Each has nulls, NaN, infinities, strange codes and repeats, and one key with a third of its rows.
"""

import math
import random
from datetime import date

from offblock.schemas import TREE_NODE
from tests.building import (
    CSV_HEADER,
    csv_line,
    flight,
    json_line,
    message,
    ontime,
    scored,
)

_CARRIERS = (["AA", "UA", "DL", "WN"], [None, "", "aa", "AAQ", "N'K", "A_A", "A\\"])
_AIRPORTS = (
    ["ATL", "ATL", "SFO", "DEN", "BOS", "JKF"],
    [None, "", "atl", "ATL ", "ÅTL", "JFK", "\U0001f6eb", "ﬁ"],
)
_DELAYS = (
    [0.0, 0.0, 0.0, 7.0, 39.5, 40.0, 41.0, 120.0],
    [None, math.nan, math.inf, -math.inf, -3.0],
)
_LENGTHS = ([75.0, 120.0, 700.5, 1500.0], [None, math.nan, math.inf, 0.0, -0.0, -74.0])
_CLOCK_TIMES = ([5, 930, 1249, 1250, 1455, 2350], [None, 2400, 2401, 1375, -50, -151])
_WEEKDAYS = ([1, 2, 6, 7], [None, 10, 0, -1])
_CLASSES = ([0.0, 1.0], [None, None, None, math.nan, 2.0])
_FLIGHT_NUMBERS = (["1", "2", "3", "44"], [None, "", "001", "667D"])
_DAYS = (
    [date(2024, 6, day) for day in (1, 2, 3, 8, 9, 10)],
    [None, date(2024, 2, 29), date(2023, 12, 31)],
)

_MALFORMED_KEYS = [
    "",
    "_",
    "2024-06-02",
    "AA_2024-06-02",
    "AA_2024-02-30_SFO_DEN_1",
    "AA_2024-6-2_SFO_DEN_1",
    "AA_2024-06-02 _SFO_DEN_1",
    "AA_2024-06-02_SFO__1",
    "AA_2024-06-02_SFO_DEN_1_2",
    "AA-2024-06-02-SFO-DEN-1",
    "aa_2024-06-02_sfo_den_1",
    "UA_2024-06-02_SFO\U0001f6ebDEN_1",
    "UA_2024-06-02_SFO\nDEN_1",
]
_MALFORMED_JSON = [
    "",
    " ",
    "heartbeat",
    "null",
    "17",
    "{}",
    " {} ",
    "[]",
    '[{"_id":"x"}]',
    '{"_id":"x"}{"_id":"y"}',
]
_MISTYPED = [17.0, "n/a", True, [1], {"origin": "desk"}, 1213, 99_999_999_999]
_MALFORMED_CSV = [
    "",
    "   ",
    "export resumed",
    ",,,",
    CSV_HEADER,
    '"DAY_OF_MONTH",x',
    "day_of_month,1",
    "1,2",
]
_UNREADABLE_CSV = ["NA", "7:45", '""', "667D", "2024-02-30", "06/02/2024", '"1,5"']

_TREE = [
    ("T", "crsdeptime", None, 1249.0, 0.0),
    ("TL", "origin", "ÅTL", None, 0.0),
    ("TLL", None, None, None, 1.0),
    ("TLR", "dofw", "6", None, 1.0),
    ("TLRR", "carrier", "N'K", None, 0.0),
    ("TLRRL", None, None, None, 1.0),
    ("TR", "runway", "7", 7.0, 1.0),
    ("TRL", None, None, None, 0.0),
    ("TRR", "dist", "75.0", None, 0.0),
    ("TRRR", "dest", "", None, 1.0),
    ("TRRRL", None, None, None, 0.0),
    ("TRRRR", "crselapsedtime", None, 120.0, 0.0),
    ("TRRRRL", None, None, None, 1.0),
    ("TRRLLL", None, None, None, 1.0),
    ("X", None, None, None, 0.0),
]


class _RandomDataGenerator(random.Random):
    def value(self, choices: tuple[list, list]):
        typical_values, edge_cases = choices
        return self.choice(edge_cases if self.random() < 0.08 else typical_values)

    def is_hot(self) -> bool:
        return self.random() < 1 / 3

    def ontime(self) -> dict:
        record = ontime(
            day_of_month=self.value(_WEEKDAYS),
            day_of_week=self.value(_WEEKDAYS),
            fl_date=self.value(_DAYS),
            carrier=self.value(_CARRIERS),
            fl_num=self.value(_FLIGHT_NUMBERS),
            **{name: self.value(_AIRPORTS) for name in ("origin", "dest")},
            **{
                name: self.value(_CLOCK_TIMES)
                for name in ("crs_dep_time", "crs_arr_time")
            },
            **{
                name: self.value(_DELAYS) for name in ("dep_delay_new", "arr_delay_new")
            },
            **{name: self.value(_LENGTHS) for name in ("crs_elapsed_time", "distance")},
        )
        return (
            record | {"carrier": "AA", "fl_date": date(2024, 6, 2), "fl_num": "1"}
            if self.is_hot()
            else record
        )

    def flight(self) -> dict:
        record = self.ontime()
        key = "_".join(
            str(record[name])
            for name in ("carrier", "fl_date", "origin", "dest", "fl_num")
        )
        return flight(
            flight_id=self.value(([key], _MALFORMED_KEYS)),
            dofw=record["day_of_week"],
            **{
                name: self.value(([record[name]], ["UA", "DEN"]))
                for name in ("carrier", "origin", "dest")
            },
            crsdephour=self.value(([9, 9, 12, 24], [None, 3])),
            crsdeptime=record["crs_dep_time"],
            depdelay=record["dep_delay_new"],
            crsarrtime=record["crs_arr_time"],
            arrdelay=record["arr_delay_new"],
            crselapsedtime=record["crs_elapsed_time"],
            dist=record["distance"],
        )

    def scored(self) -> dict:
        schedule = {
            name: value for name, value in self.flight().items() if name in scored()
        }
        label = self.value(_CLASSES) if self.random() < 0.7 else None
        return schedule | {"label": label, "pred_dtree": self.value(_CLASSES)}

    def clean(self) -> dict:
        record = {
            name: value for name, value in self.flight().items() if name != "flight_id"
        }
        return record | {
            "dofm": 2,
            "fldate": self.value((["2024-06-02"], [None, "June"])),
            "flnum": self.value(_FLIGHT_NUMBERS),
        }

    def json(self, record: dict) -> str:
        if self.random() < 0.15:
            record = record | {
                self.choice([*record, "DOFW", "ops"]): self.choice(_MISTYPED)
            }
        text = json_line(record)
        corrupted = [
            f" {text}\t",
            text[: self.randrange(len(text))],
            f"{text} x",
            f"{text}]",
            self.choice(_MALFORMED_JSON),
        ]
        return self.value(([text], corrupted))

    def csv(self) -> str:
        record = self.ontime()
        if self.random() < 0.15:
            record[self.choice(list(record))] = self.choice(_UNREADABLE_CSV)
        elif self.random() < 0.3:
            record = {
                name: None if value is None else f'"{value}"'
                for name, value in record.items()
            }
        suffix = self.choice(["", "", ",", ',"late crew, then fog"', "," * 1500])
        return self.value(([csv_line(record) + suffix], _MALFORMED_CSV))

    def repeated(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8)

    def lines(self, texts: list[str]) -> list[dict]:
        lines = [
            (self.choice(["a.txt", "A.txt", "b .txt"]), text)
            for text in self.repeated(texts)
        ]
        return [
            {"line_id": line_id, "file_name": name, "line_text": text}
            for line_id, (name, text) in enumerate([*lines, ("blank.txt", "")])
        ]

    def messages(self, records: list[dict]) -> list[dict]:
        hot_key = {"flight_id": "AA_2024-06-02_ATL_SFO_1"}
        payloads = self.repeated(
            [
                None,
                *(
                    self.json(record | hot_key if self.is_hot() else record)
                    for record in records
                ),
            ]
        )
        msg_ids = self.sample(range(len(payloads)), len(payloads))
        # Whole-hour offsets put many messages exactly on window, gap and lead-time boundaries.
        time_offsets = (
            3600 * self.randrange(60) + self.choice([0, 0, 0, 1e-6, 1.999, 2, 900])
            for _ in payloads
        )
        return list(map(message, msg_ids, payloads, time_offsets))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    scored_by_id = {
        row["flight_id"]: row for row in (generator.scored() for _ in range(400))
    }
    scored_by_id |= {
        key: scored(flight_id=key, pred_dtree=1.0) for key in _MALFORMED_KEYS
    }
    resent_unchanged = list(scored_by_id.values())[:40]
    return {
        "ontime_records": generator.repeated(
            [{}, *(generator.ontime() for _ in range(900))]
        ),
        "ontime_lines": generator.lines([generator.csv() for _ in range(500)]),
        "clean_lines": generator.lines(
            [generator.json(generator.clean()) for _ in range(300)] + _MALFORMED_JSON
        ),
        "train_flights": generator.repeated(
            [{}, *(generator.flight() for _ in range(350))]
        ),
        "test_flights": generator.repeated(
            [
                {},
                flight(carrier="Y8", dofw=3),
                *(generator.flight() for _ in range(400)),
            ]
        ),
        "flight_messages": generator.messages(
            [flight(origin="QWG"), *(generator.flight() for _ in range(400))]
        ),
        "scored_messages": generator.messages(
            [generator.scored() for _ in range(360)] + resent_unchanged
        ),
        "scored_flights": list(scored_by_id.values()),
        "tree_nodes": [dict(zip(TREE_NODE.names, node)) for node in _TREE],
    }
