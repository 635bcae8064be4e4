"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fleet_health.operators import fleet as FL
from fleet_health.sources import messages as MSG
from fleet_health.streaming import jobs as J
from helpers import envelopes

# Made-up predictions spread over several files; one machine receives a late
# message and a repeated payload.
PAYLOADS = [
    {"MID": f"m{i % 4}", "timestamp": f"2025-04-02 10:{(i * 7) % 60:02d}:00", "status_label": "normal", "rul_pred": float(200 - i * 3)}
    for i in range(40)
] + ['{"MID": "bad"', {"MID": "", "rul_pred": 1.0}]


def topic_folder(spark, files=4):
    folder = tempfile.mkdtemp(prefix="fleet-topic-")
    env = envelopes(spark, PAYLOADS, step_seconds=7)
    for i in range(files):
        env.where(F.col("offset") % files == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return folder, env


def test_fleet_state_stream_survives_restart(spark):
    folder, env = topic_folder(spark)
    out = tempfile.mkdtemp(prefix="fleet-stream-")
    for _ in range(2):
        stream = MSG.stream_messages(spark, f"{folder}/*", max_files_per_trigger=1)
        q = J.start_fleet_state(stream, f"{out}/snap", f"{out}/ckpt", "availableNow")
        q.awaitTermination()
    got = J.read_fleet_state(spark, f"{out}/snap")
    want = FL.latest_state(FL.valid_predictions(FL.decode_predictions(env)))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert len(J.committed_batches(spark, f"{out}/snap")) == 4


def test_compacted_fleet_state_reads_the_same(spark):
    folder, env = topic_folder(spark)
    out = tempfile.mkdtemp(prefix="fleet-stream-")
    want = FL.latest_state(FL.valid_predictions(FL.decode_predictions(env)))
    stream = MSG.stream_messages(spark, f"{folder}/part=[01]", max_files_per_trigger=1)
    J.start_fleet_state(stream, f"{out}/snap", f"{out}/ckpt", "availableNow").awaitTermination()
    assert J.compact_fleet_state(spark, f"{out}/snap", f"{out}/compact") == 1
    stream = MSG.stream_messages(spark, f"{folder}/*", max_files_per_trigger=1)
    J.start_fleet_state(stream, f"{out}/snap2", f"{out}/ckpt2", "availableNow").awaitTermination()
    assert J.compact_fleet_state(spark, f"{out}/snap", f"{out}/compact") is None
    got = J.read_fleet_state(spark, f"{out}/snap2", f"{out}/compact")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_counters_and_recent_history_streams(spark):
    folder, env = topic_folder(spark)
    out = tempfile.mkdtemp(prefix="fleet-stream-")
    q = J.start_counters(MSG.stream_messages(spark, f"{folder}/*", max_files_per_trigger=2), f"{out}/c", f"{out}/ck1", "availableNow")
    q.awaitTermination()
    c = J.read_counters(spark, f"{out}/c").first()
    assert c["messages"] == 40
    q = J.start_recent_history(MSG.stream_messages(spark, f"{folder}/*", max_files_per_trigger=1), f"{out}/r", f"{out}/ck2", keep=10, trigger="availableNow")
    q.awaitTermination()
    got = J.read_recent_history(spark, f"{out}/r")
    valid = FL.valid_predictions(FL.decode_predictions(env))
    want = valid.orderBy(*[F.col(x).desc() for x in FL.ARRIVAL]).limit(10).select("partition", "offset", "arrival_ts", "MID", F.col("rul_pred").alias("rul"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_message_rates_stream_counts_every_message(spark):
    payloads = [{"MID": f"m{i % 3}", "seq_id": i // 2, "timestamp": "t"} for i in range(300)]
    folder = tempfile.mkdtemp(prefix="fleet-topic-")
    env = envelopes(spark, payloads, step_seconds=2)
    for i in range(3):
        env.where(F.col("offset") % 3 == i).coalesce(1).write.parquet(f"{folder}/part={i}")
    out = tempfile.mkdtemp(prefix="fleet-stream-")
    q = J.start_message_rates(MSG.stream_messages(spark, f"{folder}/*", max_files_per_trigger=1), f"{out}/w", f"{out}/ck", trigger="availableNow")
    q.awaitTermination()
    got = J.read_message_rates(spark, f"{out}/w", J.message_rate_windows(env))
    want = J.message_rate_windows(env)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.agg(F.sum("messages")).first()[0] == 300


def test_stream_jobs_match_check_sql(spark, data_root):
    from compare import assert_same
    from fleet_health.plans import fleet_sql, readings_sql, streams

    folder = f"{data_root}/sf0.01"
    assert_same(streams.motor_message_rates(spark, folder), folder, readings_sql.MOTOR_MESSAGE_RATES_SQL)
    assert_same(streams.fleet_state_stream(spark, folder), folder, fleet_sql.LATEST_STATE_SQL)
    assert_same(streams.fleet_counters_stream(spark, folder), folder, fleet_sql.FLEET_COUNTERS_SQL)
    assert_same(streams.recent_history_stream(spark, folder), folder, fleet_sql.RECENT_HISTORY_SQL)


def test_scoring_stream_equals_batch_scoring_across_restart(spark):
    from fleet_health import schema as S
    from fleet_health.operators import models as M

    # Made-up readings and labels, just enough to fit two small models.
    payloads = [
        {"MID": f" m{i % 3} ", "seq_id": i, "timestamp": f"2025-04-02 10:{i % 60:02d}:00",
         **{s: float((i * (k + 3)) % 17) for k, s in enumerate(S.SENSORS)}}
        for i in range(60)
    ] + ['{"MID": "x", "se', {"seq_id": 1, "timestamp": "t"}, {"MID": "m9", "timestamp": "None", "sensor_00": "1.5"}]
    env = envelopes(spark, payloads)
    train = spark.createDataFrame(
        [tuple(float((i * (k + 3)) % 17) for k in range(len(S.SENSORS))) + (float(i % 40), float(i % 40 < 10)) for i in range(80)],
        ", ".join(f"{s} double" for s in S.SENSORS) + ", hours_remaining_healthy double, machine_failure_in_24hrs double",
    )
    rul = M.fit_rul(train, S.SENSORS, "forest", numTrees=3, maxDepth=3)
    fail = M.fit_failure(train, S.SENSORS, numTrees=3, maxDepth=3)
    folder = tempfile.mkdtemp(prefix="fleet-topic-")
    for i in range(3):
        env.where(F.col("offset") % 3 == i).coalesce(1).write.parquet(f"{folder}/part={i}")
    out = tempfile.mkdtemp(prefix="fleet-stream-")
    for _ in range(2):
        stream = MSG.stream_messages(spark, f"{folder}/*", max_files_per_trigger=1)
        J.start_scoring(stream, rul, fail, f"{out}/p", f"{out}/ck", "availableNow").awaitTermination()
    got = MSG.decoded_prediction_values(MSG.read_messages(spark, f"{out}/p"))
    want = MSG.decoded_prediction_values(J.scored_predictions(env, rul, fail))
    assert got.count() == 61
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.where(F.col("MID") == "m0").count() == 20


def test_message_rates_of_partitions_read_one_after_another(spark, tmp_path):
    from fleet_health.plans import streams

    # Made-up readings of one hour in four topic partitions; each file holds one of them from start to end.
    topic = f"{tmp_path}/reading_messages.parquet"
    for partition in range(4):
        payloads = [{"MID": f"m{partition}", "seq_id": i} for i in range(60)]
        envelopes(spark, payloads, step_seconds=60, partition=partition).coalesce(1).write.mode("append").parquet(topic)
    for output in (None, f"{tmp_path}/out", f"{tmp_path}/out"):
        got = streams.motor_message_rates(spark, str(tmp_path), output, max_files_per_trigger=1)
        assert got.agg(F.sum("messages")).first()[0] == got.count() == 240
