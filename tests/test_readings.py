"""Reading messages, motor commands and backfills."""

from __future__ import annotations

import datetime as dt

import pytest
from fleet_health.operators import motors as MO
from helpers import history_rows

# Made-up reading payloads covering the decoder's rules.
PAYLOADS = [
    '{"MID": 100, "seq_id": 5, "timestamp": "2025-04-02 10:00:00", "sensor_00": "1.5", "sensor_01": NaN, "sensor_02": 2.5, "extra": 1}',
    {"MID": " m1 ", "seq_id": 6, "timestamp": " 2025-04-02 10:00:01 "},
    {"MID": "m2", "seq_id": 7, "timestamp": "None"},
    {"seq_id": 8, "timestamp": "2025-04-02 10:00:03"},
    {"MID": "m3", "seq_id": 9},
    '{"MID": "m4", "seq',
    {"MID": "m5", "seq_id": 10, "timestamp": "2025-02-30 10:00:00"},
    {"MID": "m6", "seq_id": 11, "timestamp": "2025-04-02 10:00:00.5"},
]


def commands(spark, rows):
    # Made-up start/stop commands, for the tests only.
    data = [
        (i, dt.datetime(2026, 11, 2) + dt.timedelta(minutes=i), m, c, f, s, e)
        for i, (m, c, f, s, e) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "command_offset bigint, issued_at timestamp, motor_id string, cmd string, csv_file string, start_line bigint, end_line bigint",
    )


def test_motor_registry_state_machine(spark):
    log = commands(spark, [
        ("1", "start", "f1", 1, 10),
        (" 1", "start", "f2", 5, 6),
        ("1", "stop", None, None, None),
        ("1", "stop", None, None, None),
        ("2", "stop", None, None, None),
        ("3", "start", "f3", 9, 2),
        ("1", "start", "f4", 3, 4),
    ])
    for buckets in (1, 3):
        reg = {r["motor_id"]: r for r in MO.motor_registry(log, num_buckets=buckets).collect()}
        assert set(reg) == {"1", "3"}
        assert reg["1"]["running"] and reg["1"]["csv_file"] == "f4" and reg["1"]["starts"] == 2
        assert reg["1"]["stopped_at"] is None
        assert reg["3"]["start_line"] == 9 and reg["3"]["end_line"] == 2


def test_motor_registry_records_stop(spark):
    log = commands(spark, [("1", "start", "f1", 1, 10), ("1", "stop", None, None, None), ("1", "stop", None, None, None)])
    r = MO.motor_registry(log).first()
    assert not r["running"] and r["stopped_at"] == dt.datetime(2026, 11, 2, 0, 1)


def test_slice_history_replays_each_line_once(spark):
    hist = history_rows(spark, [(i, f"2025-03-01 00:{i:02d}:00", "1") for i in range(6)], source="f1")
    rows = MO.slice_history(MO.numbered_lines(hist, num_buckets=2), "m1", "f1", 2, 9).collect()
    assert sorted(r["seq_id"] for r in rows) == [2, 3, 4, 5, 6]
