"""Builders for small hand-made inputs used across the tests."""

from __future__ import annotations

import datetime as dt
import json

from fleet_health import schema as S


def history_rows(spark, rows, source="/made/up/file.csv"):
    """History table from (c0, timestamp, rul_text) triples; sensors are filled with '1.0'."""
    data = []
    for c0, ts, rul in rows:
        data.append((source, str(c0), ts, *["1.0"] * len(S.SENSORS), rul))
    return spark.createDataFrame(data, S.history_schema())


def envelopes(spark, payloads, start=dt.datetime(2026, 11, 2, 0, 0, 0), step_seconds=1, partition=0):
    """Envelope rows from payloads (dicts become JSON, strings are used as they are)."""
    rows = []
    for i, p in enumerate(payloads):
        text = p if isinstance(p, str) else json.dumps(p)
        rows.append((None, text.encode("utf-8"), "made_up_topic", partition, i, start + dt.timedelta(seconds=i * step_seconds)))
    return spark.createDataFrame(rows, S.ENVELOPE)
