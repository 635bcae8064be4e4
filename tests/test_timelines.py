"""Health episodes, reconciled topics, replay sessions and drift against slow, plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from fleet_health.operators import fleet as FL
from fleet_health.operators import motors as MO
from fleet_health.plans import fleet
from helpers import envelopes

START = dt.datetime(2026, 11, 2)


def made_up_predictions(seed: int, n: int = 400) -> list[dict]:
    rnd = random.Random(seed)
    ruls = [0.0, 49.999, 50.0, 99.9, 100.0, 500.0]
    return [
        {"MID": rnd.choice(["hot", "hot", "hot", " b", "c"]), "timestamp": f"t{rnd.randrange(6)}", "rul_pred": rnd.choice(ruls[rnd.randrange(3) * 2 :])}
        for _ in range(n)
    ]


@pytest.mark.parametrize("slices", [None, 1, 7, 400])
def test_episodes_equal_a_walk_through_each_machine(spark, slices):
    sent = made_up_predictions(1) + ['{"MID":"hot","rul_pred":NaN}']
    valid = FL.valid_predictions(FL.decode_predictions(envelopes(spark, sent, step_seconds=9_000)))
    by_machine: dict[str, list] = {}
    for r in valid.orderBy(*FL.ARRIVAL).collect():
        by_machine.setdefault(r["MID"], []).append(r)
    expected = set()
    for mid, rows in by_machine.items():
        for number, (status, part) in enumerate(groupby(rows, key=lambda r: r["status"]), start=1):
            part = list(part)
            least = min((r["rul_pred"] for r in part if not math.isnan(r["rul_pred"])), default=None)
            expected.add((mid, number, status, part[0]["arrival_ts"], part[-1]["arrival_ts"], len(part), least))
    assert {tuple(r) for r in FL.health_episodes(valid, num_buckets=slices).collect()} == expected


@pytest.mark.parametrize("slices", [None, 9])
def test_readings_go_to_the_latest_session(spark, slices):
    # Made-up commands: the second start of m1 comes in the same second as its stop and a further start.
    at = [START + dt.timedelta(minutes=m) for m in range(10)]
    log = [
        (0, at[1], " m1", "start", 1, 3), (1, at[2], "m1", "start", 5, 9), (2, at[4], "m1", "stop", None, None), (3, at[4], "m1", "start", 2, 4),
        (4, at[4], "m1", "stop", None, None), (5, at[4], "m1", "start", 4, 2), (6, at[5], "m2", "stop", None, None), (7, at[5], "m2", "start", None, 2),
    ]
    schema = "command_offset long, issued_at timestamp, motor_id string, cmd string, start_line long, end_line long"
    sent = [("m1", 0, 1), ("m1", 1, 1), ("m1", 2, 1), ("m1", 3, 2), ("m1", 3, 7), ("m1", 3, None), ("m1", 4, 3), ("m1", 9, 4), ("m2", 1, 1), ("m9", 6, 1)]
    rows = spark.createDataFrame([(m, at[i], s) for m, i, s in sent], "MID string, arrival_ts timestamp, seq_id long")
    got = MO.replay_sessions(spark.createDataFrame(log, schema), rows, num_buckets=slices).collect()
    assert {(r["command_offset"], r["motor_id"], r["started_at"], *tuple(r)[3:]) for r in got} == {
        (0, "m1", at[1], 3, 5, 2, 1, 2),
        (3, "m1", at[4], 3, 0, 0, 0, 0),
        (5, "m1", at[4], 0, 2, 0, 0, 2),
        (7, "m2", at[5], 0, 0, 0, 0, 0),
    }


def test_last_episode_is_the_latest_state(spark, data_root):
    folder = f"{data_root}/sf0.01"
    last = fleet.health_episodes(spark, folder).groupBy("MID").agg(F.max_by("status", "episode").alias("status"))
    assert last.exceptAll(fleet.latest_state(spark, folder).select("MID", "status")).isEmpty()
