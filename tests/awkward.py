"""Small edge-case tables with many ties, boundary values and dirty records.

All data is synthetic, including the malformed lines and files.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sensorferry.schema import JSON_FIELD_BY_COLUMN
from sensorferry.sources.tables import TABLE_SCHEMAS, table_location

JST_OFFSET = timedelta(hours=9)
ONE_MICROSECOND = timedelta(microseconds=1)

ROOMS = ["H1", "H1", "H1", "H1 ", "", "CAFÉ", "会議室Ｗ", "😀", 'Q"\\', "B|2"]
DEVICES = ["10.0.0.1", "10.0.0.1", "10.0.0.2", "10.0.0.3", "", None]
LABELS = [None, None, "", "x", "two\nlines", 'say "hi"', "日誌 "]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    0.5,
    20.0,
    21.5,
    22.25,
    23.0,
    1000.0,
]
NUMERIC_STRINGS = [
    *(
        None,
        None,
        "0",
        "-0",
        "21.5",
        "21.50",
        " 22\t",
        "+.5",
        "7.",
        "1e3",
        "-INF",
        "Infinity",
    ),
    *(
        "",
        "nan",
        "err",
        "1,5",
        "1d",
        "0x1p3",
        "1_0",
        "１２",
        ".",
        "e3",
        "1e",
        "- 1",
        "in",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        "2023-02-30T00:00:00",
        "2023-01-01T24:00:00",
        "2023-01-01T00:00:60",
        "2023-01-01",
    ),
    *(
        "2023-01-01 00:00:00",
        "2023-01-01T00:00:00\n",
        "2023-01-01T00:00:00.1234567",
        "soon",
    ),
]
FILE_NAMES = [
    *(
        "a.json",
        "B.json",
        "a b+c%41.v1.json",
        "old_日誌.json.json",
        "ｚ.json",
        "😀.json",
    ),
    *("x2022*[1]=~:.json", "C.JSON", "d.json.bak", "sub/e.json"),
]

# Just before the Unix epoch, a year boundary, New York's DST gap, and both sides of the cutover.
EARLY_STARTS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2022, 12, 31, 22),
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 5, 1, 8),
]
LATE_STARTS = [
    datetime(2023, 5, 20, 23),
    datetime(2023, 6, 1, 8),
    datetime(2023, 7, 31, 23),
]
TIME_STEPS = [
    *(
        timedelta(minutes=count)
        for count in (1, 1, 1, 5, 5, 5, 5, 10, 15, 15, 30, 60, 400)
    ),
    *(
        timedelta(minutes=30) + ONE_MICROSECOND,
        timedelta(minutes=15) - ONE_MICROSECOND,
        timedelta(minutes=60) + ONE_MICROSECOND,
    ),
    *(
        timedelta(seconds=1),
        timedelta(seconds=1) - ONE_MICROSECOND,
        timedelta(milliseconds=400),
    ),
]

TRIP_TEMPLATES = [
    '{"trip_id":"%s","km":1.50,"odo":9007199254740993,"route":[{"s":0,"g":[[1],[2.0]]},{}]}',
    '{ "route": [{"g": [[1.0], [2]], "s": 0e5}, {}], "odo": 9007199254740993,'
    ' "km": 15e-1, "trip_id": "%s" }',
    '{"trip_id":"%s","km":1.50,"odo":9007199254740992,"route":[{},{"s":0,"g":[[1],[2.0]]}]}',
    '{"trip_id":"%s","km":"1.5","memo":null,"route":"none","ok":true}',
    ' {"trip_id":"%s","memo":"\\u6e0b\\u6ede \\"_source\\":{}","ok":1,"a.b":[],"a":{"b":1}}\t',
    '{"ok":1.0,"a":{"b":1},"a.b":[],"memo":"渋滞 \\"_source\\":{}","trip_id":"%s"}',
    '{"trip_id":7,"note":"%s","_source":{"delete":{}}}',
]


def write_tables(folder, rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_location(str(folder), name))
    return str(folder)


def generate_rows_by_table(seed=1):
    rng = random.Random(seed)
    stored = _generate_series(rng, EARLY_STARTS)
    overlap = [
        row
        for row in stored
        if row["jptime"] >= EARLY_STARTS[-1] and rng.random() < 0.8
    ]
    recent = [_mutate_row(rng, row) for row in overlap] + _generate_series(
        rng, LATE_STARTS
    )
    pool = rng.sample(stored + recent, 250) + recent[-40:] + [stored[0]] * 60
    raw_readings = [_generate_raw_reading(rng, rng.choice(pool)) for _ in range(900)]
    indices = ["co2", "old_co2 +ｚ", "old_co2 +😀", "CO2", "solar"]
    return {
        "stored_readings": stored,
        "recent_readings": recent,
        "target_readings": _generate_target_readings(rng, stored + recent),
        "bulk_errors": [
            _generate_bulk_error(rng, rng.choice(stored[:60])) for _ in range(150)
        ],
        "sensor_hits": _assign_to_files(rng, raw_readings),
        "dump_lines": _assign_to_files(
            rng, [{"line": _generate_dump_line(rng, row)} for row in raw_readings[:400]]
        ),
        "array_files": [_generate_array_file(rng, n, raw_readings) for n in range(30)],
        "source_docs": _generate_documents(
            rng, indices, [_generate_body(rng, row) for row in raw_readings]
        )
        + _generate_documents(
            rng, ["leaf", "a+leaf.v1", "leaf_日誌.json"], _generate_trips(rng)
        ),
        "drive_dump": _assign_to_files(
            rng,
            [
                {"body": body}
                for body in _generate_trips(rng) + [None, "[1]", '"x"', '{"a":'] * 3
            ],
        ),
        "drive_copies": _generate_documents(
            rng, ["a", "B", "old_日誌.json", "spare"], _generate_trips(rng)
        ),
    }


def _generate_series(rng, start_times):
    rows_by_key = {}
    for room in ROOMS:
        for timestamp in start_times:
            device, ppm = rng.choice(DEVICES), 1000.0
            for _ in range(rng.randint(1, 35)):
                if rng.random() < 0.15:
                    ppm = rng.choice(
                        [0.0, 400.0, 700.0, 1000.0, 1000.5, 1300.0, 9999.0]
                    )
                utc = timestamp - JST_OFFSET
                rows_by_key[room, timestamp] = {
                    "number": room,
                    "jptime": timestamp,
                    "utctime": rng.choice(
                        [utc] * 9 + [None, timestamp, start_times[1] - JST_OFFSET]
                    ),
                    "ip": rng.choice([device] * 9 + DEVICES),
                    "ppm": rng.choice([ppm] * 30 + NUMBERS[:4]),
                    **{
                        name: rng.choice(NUMBERS)
                        for name in ("temp", "rh", "temperature")
                    },
                    **{
                        name: rng.choice(LABELS)
                        for name in ("data", "index_name", "ms")
                    },
                }
                timestamp += rng.choice(TIME_STEPS)
    return list(rows_by_key.values())


def _mutate_row(rng, row):
    changes = [
        {},
        {},
        {"temp": rng.choice(NUMBERS)},
        {"data": rng.choice(LABELS), "rh": None},
    ]
    return row | rng.choice(changes)


def _generate_target_readings(rng, source_rows):
    rows = []
    for n, row in enumerate(rng.choices(source_rows + [source_rows[-1]] * 100, k=1200)):
        key_overrides = [
            {"number": None},
            {"jptime": None},
            {"number": row["number"].lower()},
        ] + [{}] * 12
        index = rng.choice(["co2_modbus"] * 9 + ["co2_modbus_trial"])
        metadata = {"seq_no": (n - 300) * 1001, "hit_id": f"t{n}", "hit_index": index}
        rows.append(_mutate_row(rng, row) | rng.choice(key_overrides) | metadata)
    return rows


def _generate_bulk_error(rng, row):
    return {
        "op_type": "create",
        "hit_index": rng.choice(["co2_modbus"] * 6 + ["other", None]),
        "status": rng.choice([429, 429, 503, 503, 400, 409, None]),
        "failure": rng.choice(
            [None, {"kind": None}, {"kind": "full"}, {"kind": "Full"}]
        ),
        "number": rng.choice(
            [row["number"], row["number"].lower(), row["number"], None]
        ),
        "jptime": rng.choice([row["jptime"]] * 9 + [None]),
    }


def _generate_timestamp_string(rng, ts):
    unpadded = f"{ts.year}-{ts.month}-{ts.day}T{ts.hour}:{ts.minute}:{ts.second}"
    naive_timestamp = rng.choice(
        [ts.isoformat(), ts.isoformat(timespec="microseconds"), unpadded]
    )
    valid = naive_timestamp + rng.choice(
        ["", "", "", "Z", "+09:00", "+0900", "-03:30", "+23:59"]
    )
    return rng.choice([valid] * 14 + [None, None, "", rng.choice(INVALID_TIMESTAMPS)])


def _generate_raw_reading(rng, row):
    return {
        "number": rng.choice(
            [row["number"]] * 5 + [row["number"].lower()] * 3 + [None]
        ),
        "jptime": _generate_timestamp_string(rng, row["jptime"]),
        "utctime": _generate_timestamp_string(rng, row["jptime"] - JST_OFFSET),
        "ip": rng.choice([row["ip"]] * 9 + DEVICES),
        **{
            name: rng.choice(NUMERIC_STRINGS)
            for name in ("temp", "rh", "ppm", "temperature")
        },
        **{name: rng.choice(LABELS) for name in ("data", "index_name", "ms")},
    }


def _generate_body(rng, raw_reading):
    fields = {
        JSON_FIELD_BY_COLUMN[name]: value
        for name, value in raw_reading.items()
        if value or rng.random() < 0.6
    }
    extras = [
        {},
        {"ms": 13, "RH": 40.5},
        {"PPM": [1], "ppm": 5},
        {"meta": {"number": "Z"}},
    ]
    return json.dumps(fields | rng.choice(extras), ensure_ascii=rng.random() < 0.5)


def _generate_envelope(rng, raw_reading):
    metadata = rng.choice(['"_index":"co2","_id":"a\\"{",', '"_score": 1, ', ""])
    return f'{{{metadata}"_source": {_generate_body(rng, raw_reading)}}}'


def _generate_dump_line(rng, raw_reading):
    valid = _generate_envelope(rng, raw_reading)
    malformed_lines = [
        *(
            "",
            " \t",
            valid[:-1],
            valid[:20],
            valid + valid,
            valid + " x",
            f"[{valid}]",
            f"{valid},{valid}",
        ),
        *(
            "null",
            "{}",
            '{"_source":null}',
            '{"_SOURCE":{}}',
            '{"_source":"{}"}',
            '{"_source":[]}',
        ),
        *('{"_source":{}}', "{'_source':{}}"),
    ]
    return valid if rng.random() < 0.75 else rng.choice(malformed_lines)


def _generate_array_file(rng, file_number, raw_readings):
    elements = [
        _generate_envelope(rng, row)
        for row in rng.choices(raw_readings, k=rng.randint(0, 4))
    ]
    elements += rng.choice(
        [[], [], ['{"_id":"bare"}'], ["null", "3", '{"_id":"s","_source":1}']]
    )
    valid = "[\n" + ",\n".join(elements) + "\n]\n"
    content = rng.choice(
        [valid] * 12 + ["", valid[:-3], valid + valid, '{"_source":{}}']
    )
    return {"file_name": f"{file_number}{rng.choice(FILE_NAMES)}", "content": content}


def _generate_trips(rng):
    return [rng.choice(TRIP_TEMPLATES) % rng.randrange(25) for _ in range(300)] + [
        "{}"
    ] * 20


def _generate_documents(rng, indices, bodies):
    return [
        {"hit_index": rng.choice(indices), "hit_id": f'd"{n}}}', "body": body}
        for n, body in enumerate(bodies)
    ]


def _assign_to_files(rng, rows):
    return [
        {"file_name": rng.choice(FILE_NAMES), "line_no": n * 997} | row
        for n, row in enumerate(rows)
    ]
