"""Generators for input tables with a high proportion of edge cases.

All data here is synthetic test data, including the deliberately corrupted messages and files.
"""

import json
import math
import random
from datetime import datetime, timedelta

from herdflow.schemas import MEASURES
from tests.helpers import add_part_file, hour, message, make_reading

COW_IDS = [1, 1, 1, 2, 3, 4, -5, 2**62 + 1]
# This local time falls in New York's daylight saving gap.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
EDGE_CASE_TIMES = [
    DST_GAP_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1969, 12, 31, 17),
    datetime(1970, 1, 1, 3),
    datetime(2250, 6, 1, 12),
]
BOUNDARY_EPOCH_SECONDS = [253402300799.4, 253402300799.5, -62135596800.5]
EDGE_CASE_EPOCH_SECONDS = [
    1.5,
    2.5,
    -1.5,
    -0.25,
    0.0,
    1.7e12,
    -1e18,
    *BOUNDARY_EPOCH_SECONDS,
]
NON_FINITE = [math.nan, math.inf, -math.inf]

INVALID_DOCUMENTS = [
    "",
    " \t",
    "null",
    " true ",
    "17",
    "-Infinity",
    "NaN",
    "nan",
    '"ping"',
    '["cow_id", "sensor_id_transformed"]',
    "{}",
    '{"cow_id": 1}',
    '{"sensor_id_transformed": 1}',
    '{"Cow_Id": 1, "sensor_id_transformed": 1}',
    '{"reading": {"cow_id": 1, "sensor_id_transformed": 1}}',
    '{"cow_id": null, "sensor_id_transformed": null}',
    '{"cow\\u005fid": 3, "sensor_id_transformed": 1, "": 0, "value": 1, "end": "", "\'": "\'"}',
    '{"cow_id": 1, "cow_id": 2, "sensor_id_transformed": 1, "device": {"a": 1, "a": [NaN]}}',
    '{"cow_id": 1, "sensor_id_transformed": 1, "note": "+INF and -INF"}',
    '{"cow_id": 1, "sensor_id_transformed": 1, "temperature": +Infinity}',
    '{"cow_id": 1, "sensor_id_transformed": 1, "temperature": -INF}',
    '{"cow_id": 1, "sensor_id_transformed": 1, "temperature": 1.}',
    '{"cow_id": 1, "sensor_id_transformed": 1, "note": "bad \\x escape"}',
    '{"cow_id": 1, "sensor_id_transformed": 1, "note": "raw \t tab"}',
    '{"cow_id": 01, "sensor_id_transformed": 1}',
    '{"cow_id": 1, "sensor_id_transformed": 1,}',
    '{"cow_id": 1, "sensor_id_transformed": 1} x',
    '{"cow_id": 1, "sensor_id_transformed": 1}{"cow_id": 2}',
    '{"cow_id": 1, "sensor_id_transformed": 1},{"end":""}]}',
    '{"cow_id": 1, "sensor_id_transformed": 1',
    '{"cow_id": 1, "sensor_id_tra',
    "{'cow_id': 1, 'sensor_id_transformed': 1}",
    '﻿{"cow_id": 1, "sensor_id_transformed": 1}',
    '1, "value": 2',
]
EDGE_CASE_TOKENS = {
    "cow_id": [
        "null",
        '"7"',
        "7.0",
        "1e2",
        "9223372036854775807",
        "9223372036854775808",
        "true",
    ],
    "temperature": 'null "101.3" NaN -Infinity 1e400 1.013E2 [38] 101 false'.split(),
    "timestamp": 'null "1740960000" -1 0 253402300800 253402300799.9 1740960000123'.split(),
    "hour_ts": [
        "null",
        "1740960000",
        '""',
        '"2025-02-30 01:00:00"',
        '"2025-03-03 24:00:00"',
        '"2025-03-03 01:00:60"',
        '"0000-03-03 01:00:00"',
        '"2025-3-3 1:00:00"',
        '"2025-03-03T01:00:00"',
        '"2025-03-03 01:00:00 "',
        '"2025-03-03 01:00:00\\n"',
        '"2025-03-09 02:30:15"',
    ],
    "is_ruminating": ["null", "1", '"true"', "{}"],
    "temperature_unit": ['"F"'] * 6
    + ['"\\u0046"', '"C"', '"f"', '"F "', '"°F"', '""', "null", "7"],
    "rumen_ph": ["6.5", "7", '"6.5"', "NaN"],
    "device": [
        '{"temperature": 21.5, "temperature_unit": "F", "tag": "a\\"b\\\\ 🐄"}',
        "[1, [2]]",
    ],
}


def _random_time(rng: random.Random) -> datetime:
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_TIMES)
    day = rng.choice([0, 1, 2, 6, 7, 8, 12, 19, 20, 21, 22, 23, 27])
    return hour(
        24 * day + rng.choice([0, 1, 5, 6, 13, 23]) + rng.choice([0, 0, 0, 0.5])
    )


def readings(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        event_time = _random_time(rng)
        base_load_time = event_time if event_time.year == 2025 else hour(0)
        row = make_reading(
            rng.choice(COW_IDS),
            temperature=rng.choice([37.1, 38.1, 38.1, 39.1, 40.1, 41.0]),
            humidity=rng.uniform(45, 85),
            timestamp=(
                rng.choice(EDGE_CASE_EPOCH_SECONDS)
                if rng.random() < 0.1
                else _random_epoch_seconds(rng)
            ),
            hour_ts=event_time,
            activity_level=rng.choice([0.0, 3.5, 6.5, 7.0, 13.0]),
            heart_rate=rng.choice([54.9, 55.0, 65.0, 70.0, 70.0, 80.0, 90.0, 90.1]),
            rumination_minutes=rng.choice([69.0, 70.0, 80.0, 100.0, 120.0]),
            milk_yield=round(rng.uniform(8, 32), 1),
            is_ruminating=rng.random() < 0.4,
            temperature_unit=rng.choice([None, "C", "f"]),
            loaded_at=base_load_time
            + timedelta(hours=rng.choice([0, 1, 1, 1.5, 2, 2.01, 30, 500])),
        )
        for name in row:
            if name != "loaded_at" and rng.random() < 0.015:
                row[name] = None
            elif name in (*MEASURES, "timestamp", "location_x") and rng.random() < 0.01:
                row[name] = rng.choice(NON_FINITE)
        rows.append(row)
        if rng.random() < 0.15:
            rows.append(
                row | rng.choice([{}, {"humidity": None}, {"is_ruminating": True}])
            )
    return rows


def _random_epoch_seconds(rng: random.Random) -> float:
    return 1740960000.25 + 9000 * rng.randrange(150)


def document(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(INVALID_DOCUMENTS)
    row = readings(rng, 1)[0]
    row["hour_ts"] = row["hour_ts"] and f"{row['hour_ts']:%Y-%m-%d %H:00:00}"
    del row["loaded_at"], row["temperature_unit"]
    fields = [
        (name, json.dumps(value)) for name, value in row.items() if rng.random() > 0.01
    ]
    for name, tokens in EDGE_CASE_TOKENS.items():
        if rng.random() < (0.08 if name in row else 0.3):
            fields.insert(
                rng.choice([0, len(fields), len(fields)]), (name, rng.choice(tokens))
            )
    return "{" + ", ".join(f'"{name}": {token}' for name, token in fields) + "}"


def messages(rng: random.Random, count: int) -> list[dict]:
    payloads = [
        None,
        b"\xff\x00",
        b'{"cow_id": 1, "sensor_id_transformed": 1, "pen": "S\xfcd"}',
    ]
    payloads += INVALID_DOCUMENTS + [document(rng) for _ in range(count)]
    payloads += [f"\r\n{document(rng)}\n".replace(", ", ",\n ") for _ in range(20)]
    payloads += rng.sample(payloads, 40)
    rng.shuffle(payloads)
    return [
        message(
            2**33 + 3 * index,
            payload,
            topic=rng.choice(["sensor-data"] * 8 + ["cow-health-data", "Sensor-Data"]),
            partition_id=rng.choice([0, 0, 0, 1, 2, 2**40]),
            broker_time=DST_GAP_TIME
            + timedelta(minutes=index // 4 + rng.randrange(-30, 30)),
        )
        for index, payload in enumerate(payloads)
    ]


def _generate_offset_commits(rng: random.Random) -> list[dict]:
    return [
        {
            "consumer_group": rng.choice(
                ["batch-writer", "batch-writer", "Batch-Writer"]
            ),
            "topic": rng.choice(
                ["sensor-data", "sensor-data", "cow-health-data", "retired"]
            ),
            "partition_id": rng.choice([0, 1, 7, 2**40]),
            "committed_offset": 2**33 + rng.randrange(3000),
            "committed_at": DST_GAP_TIME
            + timedelta(minutes=20 * rng.randrange(-3, 14)),
        }
        for _ in range(250)
    ]


def batch_files(rng: random.Random, count: int, prefix: str = "barn") -> list[dict]:
    contents = ["", "\n", "\r\n\r\n", "\n\r", "{}\r"]
    for _ in range(count):
        line_ending = rng.choice(["\n", "\n", "\r\n", "\r"])
        lines = [document(rng) for _ in range(rng.choice([1, 2, 25]))]
        contents.append(line_ending.join(lines) + rng.choice(["", line_ending]))
    suffixes = [".ndjson"] * 9 + [".NDJSON", ".ndjson.tmp"]
    return [
        {
            "file_path": f"{prefix}/{rng.choice('aZé')}/batch_{index}{suffixes[index % 11]}",
            "written_at": hour(700 + rng.randrange(3)),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _generate_checks(rng: random.Random) -> list[dict]:
    statuses = [
        "fertile",
        " Fertile ",
        "not_fertile",
        "NOT_FERTILE",
        "fertile\t",
        "unclear",
        None,
    ]
    return [
        {
            "check_id": index,
            "cow_id": rng.choice([*COW_IDS, 99, None]),
            "checked_at": _random_time(rng) if rng.random() < 0.95 else None,
            "fertility_status": rng.choice(statuses),
        }
        for index in range(400)
    ]


def prediction_log(rng: random.Random, count: int) -> list[dict]:
    labels_by_model = {
        "health": ["healthy", "at-risk", "unwell", "Unwell", None],
        "fertility": ["fertile", "not_fertile", "Fertile", None],
        "milk_yield": [None, None, None, "high"],
        "Health": ["at-risk"],
        "": ["unwell"],
        "trial/2": ["x"],
    }
    rows = []
    for _ in range(count):
        model_name = rng.choice(
            ["health", "fertility", "milk_yield"] * 8 + list(labels_by_model)
        )
        feature_hour = _random_time(rng)
        rows.append(
            {
                "cow_id": rng.choice(COW_IDS),
                "model_name": model_name,
                "feature_hour": feature_hour,
                "predicted_label": rng.choice(labels_by_model[model_name]),
                "predicted_value": rng.choice(
                    [None, None, 18.5, 21.0, 25.25, *NON_FINITE]
                ),
                "prediction_time": feature_hour
                + timedelta(hours=rng.choice([-24, 0, 0, 1.0001, 24, 72])),
            }
        )
    return rows + rows[:30]


SENSOR_TYPES = [
    {
        "sensor_name": "temperature",
        "min_valid": 38.1,
        "max_valid": 40.1,
        "enabled": True,
    },
    {
        "sensor_name": "humidity",
        "min_valid": math.nan,
        "max_valid": 80.0,
        "enabled": False,
    },
    {
        "sensor_name": "heart_rate",
        "min_valid": 80.0,
        "max_valid": 60.0,
        "enabled": None,
    },
    {
        "sensor_name": "location_x",
        "min_valid": None,
        "max_valid": math.nan,
        "enabled": True,
    },
    {
        "sensor_name": "Milk_Yield",
        "min_valid": 10.0,
        "max_valid": 30.0,
        "enabled": True,
    },
    {"sensor_name": "rumen_ph", "min_valid": 5.5, "max_valid": 7.0, "enabled": True},
]


def write_all_tables(data_dir, seed: int = 1) -> None:
    """Write all seven input tables, each as two Parquet part files."""
    rng = random.Random(seed)
    tables = {
        "readings": readings(rng, 900),
        "sensor_messages": messages(rng, 700),
        "consumer_commits": _generate_offset_commits(rng),
        "batch_files": batch_files(rng, 40),
        "fertility_checks": _generate_checks(rng),
        "prediction_log": prediction_log(rng, 1200),
        "sensor_types": SENSOR_TYPES,
    }
    for name, rows in tables.items():
        add_part_file(data_dir, name, rows[::2])
        add_part_file(data_dir, name, rows[1::2])
