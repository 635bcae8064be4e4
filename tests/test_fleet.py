"""Fleet monitor: accepted predictions, latest state and the views built on it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleet_health.operators import fleet as FL
from fleet_health.plans import fleet as plans
from fleet_health.plans import fleet_sql as SQL
from helpers import envelopes
from compare import assert_same

# Nine made-up prediction messages in arrival order: a later message for "a"
# with an older event time replaces its state; empty MID, null and
# non-numeric RUL are rejected; a quoted RUL without a label is accepted.
ARRIVALS = [
    {"MID": "a", "timestamp": "2025-04-02 10:00:00", "status_label": "normal", "rul_pred": 100.0},
    {"MID": "b", "timestamp": "2025-04-02 10:00:00", "status_label": "normal", "rul_pred": 99.999},
    {"MID": "c", "timestamp": "2025-04-02 10:00:00", "status_label": "normal", "rul_pred": 50.0},
    {"MID": "a", "timestamp": "2025-04-01 09:00:00", "status_label": "broken", "rul_pred": 49.999},
    {"MID": "d", "timestamp": "2025-04-02 10:00:00", "status_label": "broken", "rul_pred": 0.0},
    {"MID": "e", "timestamp": "2025-04-02 10:00:00", "rul_pred": "120.5"},
    {"MID": "", "timestamp": "2025-04-02 10:00:00", "status_label": "normal", "rul_pred": 10.0},
    {"MID": "f", "timestamp": "2025-04-02 10:00:00", "status_label": "normal", "rul_pred": None},
    {"MID": "g", "timestamp": "2025-04-02 10:00:00", "status_label": "normal", "rul_pred": "abc"},
]


@pytest.fixture
def arrivals(spark):
    return envelopes(spark, ARRIVALS + ['{"MID": "h", "rul_'])


def test_validity_and_reasons(spark, arrivals):
    decoded = FL.decode_predictions(arrivals)
    assert FL.valid_predictions(decoded).count() == 6
    reasons = {r["offset"]: r["reason"] for r in FL.quarantine_predictions(decoded).collect()}
    assert reasons == {6: "no_mid", 7: "bad_rul", 8: "bad_rul", 9: "not_json"}


def test_latest_state_bands_and_order(spark, arrivals):
    state = FL.latest_state(FL.valid_predictions(FL.decode_predictions(arrivals)))
    got = {r["MID"]: (r["status"], r["rul"], r["messages"]) for r in state.collect()}
    assert got["a"] == ("critical", 49.999, 2)
    assert got["b"][0] == "warning" and got["c"][0] == "warning"
    assert got["d"][0] == "critical" and got["e"] == ("normal", 120.5, 1)
    e = state.where(F.col("MID") == "e").first()
    assert e["original_status"] == "normal"
    urgency = FL.urgency_table(state, num_buckets=3).orderBy("rank").collect()
    assert [r["MID"] for r in urgency] == ["d", "a", "c", "b", "e"]
    assert urgency[3]["rul_display"] == 100.0 and urgency[3]["status"] == "warning"
    summary = FL.fleet_summary(state).first()
    assert (summary["machines"], summary["critical"], summary["warning"], summary["normal"]) == (5, 2, 2, 1)
    assert summary["messages"] == 6 and summary["last_update"] == "00:00:05"


def test_empty_fleet(spark):
    empty = FL.latest_state(FL.valid_predictions(FL.decode_predictions(envelopes(spark, ['{"MID": ""}']))))
    s = FL.fleet_summary(empty).first()
    assert (s["machines"], s["critical"], s["messages"], s["last_arrival"], s["last_update"]) == (0, 0, 0, None, "Never")
    assert FL.health_distribution(empty).count() == 0


def test_trends_need_five_points(spark, arrivals):
    valid = FL.valid_predictions(FL.decode_predictions(envelopes(spark, ARRIVALS[:4])))
    assert FL.pick_trend_machines(FL.recent_predictions(valid)).count() == 0
    valid = FL.valid_predictions(FL.decode_predictions(envelopes(spark, ARRIVALS[:5])))
    picked = FL.pick_trend_machines(FL.recent_predictions(valid)).orderBy("position").collect()
    assert [r["MID"] for r in picked] == ["a", "b", "c", "d"]
    trends = FL.rul_trends(FL.recent_predictions(valid), FL.pick_trend_machines(FL.recent_predictions(valid)), FL.latest_state(valid))
    a = trends.where(F.col("MID") == "a").first()
    assert [p["rul"] for p in a["points"]] == [100.0, 49.999]
    assert a["current_status"] == "critical"


def test_out_of_order_counts_late_messages(spark):
    # Made-up predictions for one machine, some arriving with older event times.
    msgs = [
        {"MID": "m", "timestamp": "2025-04-02 10:00:00", "rul_pred": 5},
        {"MID": "m", "timestamp": "2025-04-02 09:00:00", "rul_pred": 5},
        {"MID": "m", "timestamp": "2025-04-02 10:00:00", "rul_pred": 5},
        {"MID": "m", "timestamp": None, "rul_pred": 5},
        {"MID": "m", "timestamp": "2025-04-02 11:00:00", "rul_pred": 5},
        {"MID": "m", "timestamp": "2025-04-02 10:30:00", "rul_pred": 5},
    ]
    valid = FL.valid_predictions(FL.decode_predictions(envelopes(spark, msgs)))
    for buckets in (1, 3, 6):
        row = FL.out_of_order(valid, num_buckets=buckets).first()
        assert (row["messages"], row["late"]) == (6, 2)


def test_merge_state_equals_state_of_all(spark, arrivals):
    valid = FL.valid_predictions(FL.decode_predictions(arrivals))
    first, rest = valid.where(F.col("offset") < 3), valid.where(F.col("offset") >= 3)
    merged = FL.merge_state(FL.latest_state(first), rest)
    whole = FL.latest_state(valid)
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()


def test_encode_round_trip(spark, arrivals):
    valid = FL.valid_predictions(FL.decode_predictions(arrivals))
    encoded = FL.encode_predictions(valid)
    back = FL.decode_predictions(
        encoded.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                       F.lit("t").alias("topic"), "partition", "offset", F.lit(dt.datetime(2026, 1, 1)).alias("timestamp"))
    )
    a = valid.select("offset", "MID", "timestamp", "status_label", "rul_pred")
    b = back.select("offset", "MID", "timestamp", "status_label", "rul_pred")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    first = encoded.orderBy("offset").first()["value"]
    assert first.index('"MID"') < first.index('"timestamp"') < first.index('"status_label"') < first.index('"rul_pred"')


def test_join_predictions_multiplies_duplicate_keys(spark):
    # Made-up predictions: one key three times, one null key.
    msgs = [{"MID": " k ", "timestamp": "t", "rul_pred": 1.0}] * 3 + [{"MID": None, "timestamp": "t", "rul_pred": 2.0}]
    valid = FL.valid_predictions(FL.decode_predictions(envelopes(spark, msgs)))
    joined = FL.join_predictions(valid.select("MID", "timestamp", "status_label"), valid.select("MID", "timestamp", "rul_pred"))
    assert joined.count() == 9
    assert {r["MID"] for r in joined.collect()} == {"k"}


@pytest.mark.parametrize(
    "name,sql",
    [
        ("decode_predictions", SQL.DECODE_PREDICTIONS_SQL),
        ("valid_predictions", SQL.VALID_PREDICTIONS_SQL),
        ("quarantine_predictions", SQL.QUARANTINE_PREDICTIONS_SQL),
        ("latest_state", SQL.LATEST_STATE_SQL),
        ("fleet_state_merge", SQL.LATEST_STATE_SQL),
        ("health_distribution", SQL.HEALTH_DISTRIBUTION_SQL),
        ("urgency_table", SQL.URGENCY_TABLE_SQL),
        ("recent_predictions", SQL.RECENT_PREDICTIONS_SQL),
        ("pick_trend_machines", SQL.PICK_TREND_MACHINES_SQL),
        ("out_of_order_predictions", SQL.OUT_OF_ORDER_PREDICTIONS_SQL),
        ("join_predictions", SQL.JOIN_PREDICTIONS_SQL),
        ("fleet_summary", SQL.FLEET_SUMMARY_SQL),
    ],
)
def test_fleet_jobs_match_check_sql(spark, data_root, name, sql):
    folder = f"{data_root}/sf0.01"
    assert_same(getattr(plans, name)(spark, folder), folder, sql)


def test_join_predictions_chunks_large_multiplicities(spark, monkeypatch):
    # Made-up predictions: one key five times on each side, generated in chunks of 3.
    monkeypatch.setattr(FL, "COPY_CHUNK", 3)
    msgs = [{"MID": "k", "timestamp": "t", "rul_pred": 1.0}] * 5
    valid = FL.valid_predictions(FL.decode_predictions(envelopes(spark, msgs)))
    joined = FL.join_predictions(valid.select("MID", "timestamp", "status_label"), valid.select("MID", "timestamp", "rul_pred"))
    assert joined.count() == 25


def test_join_predictions_spreads_the_rows_of_one_key(spark, monkeypatch):
    # Made-up predictions: one key 200 times on each side, generated in chunks of 100.
    monkeypatch.setattr(FL, "COPY_CHUNK", 100)
    msgs = [{"MID": "k", "timestamp": "t", "rul_pred": 1.0}] * 200
    valid = FL.valid_predictions(FL.decode_predictions(envelopes(spark, msgs)))
    joined = FL.join_predictions(valid.select("MID", "timestamp", "status_label"), valid.select("MID", "timestamp", "rul_pred"))
    shares = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 40_000
    assert max(shares) < 20_000


def test_urgency_in_another_order_and_by_page(spark):
    # Made-up machines, two to a page.
    rows = [(m, rul, "normal", "normal", t, 1, None) for m, rul, t in [("a", 3.0, "t2"), ("b", 1.0, "t4"), ("c", 2.0, ""), ("d", 1.0, "t1"), ("e", 9.0, "t3")]]
    schema = "MID string, rul double, status string, original_status string, timestamp string, messages bigint, last_arrival timestamp"
    state = spark.createDataFrame(rows, schema)

    def machines(**options):
        return [r["MID"] for r in FL.urgency_table(state, page_size=2, **options).orderBy("rank").collect()]

    assert machines() == ["b", "d", "c", "a", "e"]
    assert machines(order_by="timestamp", descending=True) == ["b", "e", "a", "d", "c"]
    assert [machines(page=n) for n in (1, 3, 4)] == [["b", "d"], ["e"], []]
