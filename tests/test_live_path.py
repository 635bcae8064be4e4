"""The live path from readings over the published topic to the fleet state, stopped and started again."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from functools import partial

import pytest
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.operators import fleet as FL
from fleet_health.operators import models as M
from fleet_health.plans import streams, training
from fleet_health.sources import messages as MSG
from fleet_health.streaming import jobs as J
from helpers import envelopes


def made_up_reading(i: int) -> dict:
    sensors = {s: float((i * (k + 3)) % 17) for k, s in enumerate(S.SENSORS)}
    return {"MID": f" m{i % 4} ", "seq_id": i, "timestamp": f"2025-04-02 10:{(59 - i) % 60:02d}:00", **sensors}


@pytest.fixture(scope="module")
def models(spark):
    # Made-up training rows, just enough to fit two small models.
    rows = [tuple(float((i * (k + 3)) % 17) for k in range(len(S.SENSORS))) + (float(i % 40) * 5, float(i % 40 < 10)) for i in range(80)]
    train = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*S.SENSORS, S.HOURS, S.FAILURE_LABEL]))
    small = {"numTrees": 3, "maxDepth": 4}
    return M.fit_rul(train, S.SENSORS, "forest", **small), M.fit_failure(train, S.SENSORS, **small)


def drain(spark, models, topic: str, out: str) -> None:
    """Run both queries over what is new in the topic."""
    stream = MSG.stream_messages(spark, topic, max_files_per_trigger=1)
    J.start_scoring(stream, *models, f"{out}/predictions", f"{out}/checkpoint", "availableNow").awaitTermination()
    published = MSG.stream_messages(spark, f"{out}/predictions")
    J.start_fleet_state(published, f"{out}/snapshots", f"{out}/state_checkpoint", "availableNow").awaitTermination()


def test_state_from_the_published_topic_across_a_restart(spark, models, tmp_path):
    odd = ['{"MID": "m1", "se', {"MID": "", "timestamp": "t"}, {"timestamp": "t"}, {"MID": "late", "timestamp": "None"}]
    arrived = envelopes(spark, [made_up_reading(i) for i in range(60)] + odd, step_seconds=3)
    topic, out = str(tmp_path / "readings"), str(tmp_path / "live")
    drain_sizes = []
    for part in range(4):  # later files are there only after an earlier run has stopped; order of files is not order of arrival
        arrived.where(F.col("offset") % 4 == (3, 1, 0, 2)[part]).coalesce(1).write.mode("append").parquet(topic)
        if part in (1, 3):
            drain(spark, models, topic, out)
            drain_sizes.append(MSG.read_messages(spark, f"{out}/predictions").count())
    assert drain_sizes == [32, 62]

    published = MSG.read_messages(spark, f"{out}/predictions")
    assert published.where(F.array_contains(F.array(*[F.col(c).isNull() for c in S.ENVELOPE.names]), True)).isEmpty()
    assert published.where(F.col("key").cast("string") != F.get_json_object(F.col("value").cast("string"), "$.MID")).isEmpty()

    got = {r["MID"]: r for r in J.read_fleet_state(spark, f"{out}/snapshots").collect()}
    assert sorted(got) == ["late", "m0", "m1", "m2", "m3"]
    scored = {r["offset"]: r for r in FL.decode_predictions(J.scored_predictions(arrived, *models)).collect()}
    for i in range(4):
        last, row = scored[56 + i], got[f"m{i}"]
        assert (row["rul"], row["original_status"], row["timestamp"]) == (last["rul_pred"], last["status_label"], last["timestamp"])
        assert (row["messages"], row["last_arrival"]) == (15, dt.datetime(2026, 11, 2) + dt.timedelta(seconds=3 * (56 + i)))
    assert got["late"]["timestamp"] == "None"


def test_latest_state_of_the_topic_equals_the_stream(spark, models, tmp_path):
    topic, out = str(tmp_path / "readings"), str(tmp_path / "live")
    envelopes(spark, [made_up_reading(i) for i in range(20)]).write.parquet(topic)
    drain(spark, models, topic, out)
    want = FL.latest_state(FL.valid_predictions(FL.decode_predictions(MSG.read_messages(spark, f"{out}/predictions"))))
    got = J.read_fleet_state(spark, f"{out}/snapshots")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and got.count() == 4


def test_live_monitor_goes_on_where_it_stopped(spark, models, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "saved_models", lambda *_: models)
    folder, out = str(tmp_path / "tables"), str(tmp_path / "live")
    first, rest = ([made_up_reading(i) for i in part] for part in (range(10), range(10, 30)))
    envelopes(spark, first).write.parquet(f"{folder}/reading_messages.parquet")
    assert streams.live_fleet_monitor(spark, folder, output=out).agg(F.sum("messages")).first()[0] == 10
    later = envelopes(spark, rest, start=dt.datetime(2026, 11, 3)).withColumn("offset", F.col("offset") + 10)
    later.write.mode("append").parquet(f"{folder}/reading_messages.parquet")
    resumed = streams.live_fleet_monitor(spark, folder, output=out)
    assert resumed.agg(F.sum("messages")).first()[0] == 30
    anew = streams.live_fleet_monitor(spark, folder)
    assert resumed.exceptAll(anew).isEmpty() and anew.exceptAll(resumed).isEmpty()


def test_one_file_of_readings_is_scored_by_many_tasks(spark, models, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "saved_models", lambda *_: models)
    monkeypatch.setattr(training, "saved_models", lambda *_: models)
    folder, out = str(tmp_path / "tables"), tmp_path / "live"
    envelopes(spark, [made_up_reading(i) for i in range(200)]).coalesce(1).write.parquet(f"{folder}/reading_messages.parquet")
    assert streams.score_readings_stream(spark, folder, output=str(out)).count() == 200
    assert len(list((out / "predictions").glob("*.parquet"))) > 8
    batch = training.score_readings_batch(spark, folder)
    assert batch.count() == 200
    assert len(batch.inputFiles()) > 8


def test_both_models_learn_from_rows_prepared_once(spark, tmp_path, monkeypatch):
    # Made-up training rows, just enough to fit two small models.
    rows = [("a", str(i), *(float((i * (k + 3)) % 17) for k in range(len(S.SENSORS))), float(i % 40) * 5, float(i % 40 < 10)) for i in range(80)]
    fields = ", ".join([f"{S.SOURCE} string, {S.ROW_INDEX} string", *(f"{c} double" for c in [*S.SENSORS, S.HOURS, S.FAILURE_LABEL])])
    prepared, asked = spark.createDataFrame(rows, fields), []
    monkeypatch.setattr(training, "capped_rows", lambda *a: asked.append(a) or prepared)
    for fit in ("fit_rul", "fit_failure"):
        monkeypatch.setattr(M, fit, partial(getattr(M, fit), numTrees=3, maxDepth=4))
    rul_model, failure_model = training.saved_models(spark, str(tmp_path))
    assert len(asked) == 1
    assert M.score(prepared, rul_model, failure_model).count() == 80


SECOND_SESSION = """
import sys
from pyspark.sql import SparkSession
from fleet_health.operators import models
from fleet_health.sources.storage import derived_dir

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
path = derived_dir(spark, "models", "/made/up/tables") + "/forest_rul"
if sys.argv[2] == "save":
    from pyspark.ml import PipelineModel
    models.save_model(PipelineModel([]), path)
print("found" if models.has_model(spark, path) else "missing")
"""


def test_a_second_session_finds_the_saved_models(tmp_path):
    said = [
        subprocess.run([sys.executable, "-c", SECOND_SESSION, str(tmp_path), step], capture_output=True, text=True, timeout=300).stdout.strip()
        for step in ("look", "save", "look")
    ]
    assert said == ["missing", "found", "found"]
