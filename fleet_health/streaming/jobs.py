"""Structured Streaming jobs over the reading and prediction topics.

Each job is a streaming plan plus a sink that is safe to replay.  Messages go
to a topic (see ``sources.messages``).  For state and counters, every
micro-batch writes a new attempt folder under its batch id, and readers take
one committed attempt per batch id.  A batch that is re-run after a failure
therefore replaces its output for readers instead of adding to it, and no
earlier output is ever deleted.  The checkpoint folder makes a stopped query
resume where it stopped.

``trigger`` is ``"5 seconds"`` style text for a processing-time trigger, or
``"availableNow"`` to process everything available and stop (backfills and
tests).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleet_health import schema as S
from fleet_health.functions.payloads import prediction_json
from fleet_health.operators import fleet as FL
from fleet_health.operators import models as M
from fleet_health.operators import readings as R
from fleet_health.sources.messages import KafkaTopic, publish_stream
from fleet_health.sources.state import VersionedTable
from fleet_health.sources.storage import list_children, path_exists


def _batch_root(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def _new_attempt(root: str, batch_id: int) -> str:
    """A fresh folder for one attempt at writing a micro-batch's output."""
    return f"{_batch_root(root, batch_id)}/attempt={uuid.uuid4().hex}"


def _committed_attempts(spark: SparkSession, root: str, batch_id: int) -> list[str]:
    base = _batch_root(root, batch_id)
    names = sorted(n for n in list_children(spark, base) if n.startswith("attempt="))
    return [f"{base}/{n}" for n in names if path_exists(spark, f"{base}/{n}/_SUCCESS")]


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with at least one complete attempt under ``root``, ascending."""
    ids = []
    for name in list_children(spark, root):
        if name.startswith("batch_id=") and _committed_attempts(spark, root, int(name.split("=", 1)[1])):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _batch_dir(spark: SparkSession, root: str, batch_id: int) -> str:
    """The committed attempt readers use for a batch (the same one every time)."""
    return _committed_attempts(spark, root, batch_id)[0]


def read_batches(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame | None:
    """The output of the given (default: all) committed batches, one attempt each."""
    chosen = committed_batches(spark, root) if ids is None else ids
    if not chosen:
        return None
    return spark.read.parquet(*[_batch_dir(spark, root, i) for i in chosen])


def _run(writer: DataStreamWriter, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)
    return writer.start()


def _start(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    return _run(df.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint, trigger)


def scored_predictions(
    messages: DataFrame, rul_model: PipelineModel, failure_model: PipelineModel, topic: str = "predictions"
) -> DataFrame:
    """Streaming (or batch) plan: decode readings, score them, encode the predictions as messages.

    One prediction per message with MID and timestamp present; k equal
    messages give k predictions.  Each is a full envelope: the key is the
    MID, and partition, offset and time are those of its reading, so the
    predictions keep the arrival order of their readings.  Models are applied
    as one chained, shuffle-free pass.
    """
    readings = R.scoring_input(R.decode_readings(messages))
    scored = M.score(readings.select(*FL.ARRIVAL, "MID", "timestamp", *S.SENSORS), rul_model, failure_model)
    return scored.select(
        F.col("MID").cast("binary").alias("key"),
        prediction_json().cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.col("arrival_ts").alias("timestamp"),
    )


def start_scoring(
    messages: DataFrame,
    rul_model: PipelineModel,
    failure_model: PipelineModel,
    sink: KafkaTopic | str,
    checkpoint: str,
    trigger: str = "5 seconds",
) -> StreamingQuery:
    """Score the reading stream and publish one JSON prediction per reading to a topic.

    Models are loaded by the caller once per query.  A trigger without new
    readings runs no micro-batch and publishes nothing.  See
    ``publish_stream`` for what a replayed micro-batch means to readers.
    """
    return _run(publish_stream(scored_predictions(messages, rul_model, failure_model), sink), checkpoint, trigger)


def state_updates(messages: DataFrame) -> DataFrame:
    """Streaming aggregate of the fleet state: one updated row per machine per batch.

    The state store keeps one row per machine; machines never expire, so
    no watermark is needed.  Late messages still replace the state, as the
    ordering is by arrival, not event time.
    """
    return FL.latest_state(FL.valid_predictions(FL.decode_predictions(messages)))


def start_fleet_state(messages: DataFrame, snapshots: str, checkpoint: str, trigger: str = "5 seconds") -> StreamingQuery:
    """Keep the fleet state: each batch's updated machines go to a snapshot per batch id."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_new_attempt(snapshots, batch_id))

    return _start(state_updates(messages), publish, checkpoint, trigger, "update")


def _snapshots_with_batch(spark: SparkSession, snapshots: str, ids: list[int]) -> DataFrame:
    return read_batches(spark, snapshots, ids).withColumn(
        "_batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1).cast("long")
    )


def _latest_per_machine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("MID").agg(
        F.max_by(F.struct(*FL.STATE_COLUMNS, "_batch"), F.col("_batch")).alias("s")
    ).select("s.*")


def read_fleet_state(spark: SparkSession, snapshots: str, compacted: str | None = None) -> DataFrame:
    """Current fleet state: per machine, the row from its most recent snapshot.

    With ``compacted`` (a table kept by ``compact_fleet_state``), only the
    snapshots newer than the compacted ones are read, so the cost does not
    grow with the age of the stream.
    """
    base, folded = _compacted(spark, compacted)
    ids = [i for i in committed_batches(spark, snapshots) if i > folded]
    parts = [base] if base is not None else []
    if ids:
        parts.append(_snapshots_with_batch(spark, snapshots, ids))
    if not parts:
        return spark.createDataFrame([], FL_STATE_SCHEMA)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest_per_machine(rows).select(*FL.STATE_COLUMNS)


def _compacted(spark: SparkSession, compacted: str | None):
    if compacted is None:
        return None, -1
    table = VersionedTable(spark, compacted)
    if table.latest() is None:
        return None, -1
    base = table.read()
    folded = base.agg(F.max("_batch")).first()[0]
    return base, (-1 if folded is None else folded)


def compact_fleet_state(spark: SparkSession, snapshots: str, compacted: str) -> int | None:
    """Fold the snapshots written since the last compaction into a versioned state table.

    Keeps one row per machine with the batch id it came from; returns the
    newest folded batch id (None when there was nothing to fold).  Safe to
    run while the stream writes: only committed snapshots are folded.
    """
    base, folded = _compacted(spark, compacted)
    ids = [i for i in committed_batches(spark, snapshots) if i > folded]
    if not ids:
        return None
    rows = _snapshots_with_batch(spark, snapshots, ids)
    if base is not None:
        rows = base.unionByName(rows)
    VersionedTable(spark, compacted).write(_latest_per_machine(rows))
    return ids[-1]


FL_STATE_SCHEMA = (
    "MID string, rul double, status string, original_status string, timestamp string, "
    "messages bigint, last_arrival timestamp"
)


def counter_updates(messages: DataFrame) -> DataFrame:
    """Streaming global aggregate: accepted messages and the last arrival time."""
    valid = FL.valid_predictions(FL.decode_predictions(messages))
    return valid.agg(F.count(F.lit(1)).alias("messages"), F.max("arrival_ts").alias("last_arrival"))


def start_counters(messages: DataFrame, snapshots: str, checkpoint: str, trigger: str = "5 seconds") -> StreamingQuery:
    """Keep the live counters; each batch writes the running totals under its id."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_new_attempt(snapshots, batch_id))

    return _start(counter_updates(messages), publish, checkpoint, trigger, "complete")


def read_counters(spark: SparkSession, snapshots: str) -> DataFrame:
    """Latest counters; zero messages and a null time before any accepted message."""
    ids = committed_batches(spark, snapshots)
    if ids:
        return spark.read.parquet(_batch_dir(spark, snapshots, ids[-1])).select(
            F.col("messages").cast("long"), "last_arrival"
        )
    return spark.createDataFrame([(0, None)], "messages bigint, last_arrival timestamp")


def start_recent_history(
    messages: DataFrame, snapshots: str, checkpoint: str, keep: int = 1000, trigger: str = "5 seconds"
) -> StreamingQuery:
    """Keep a rolling snapshot of the last ``keep`` accepted predictions by arrival.

    Each batch reads the newest snapshot from an earlier batch, adds its own
    accepted messages, keeps the top ``keep`` by arrival and writes a new
    snapshot under its own id: the snapshot being read is never overwritten.
    """
    spark = messages.sparkSession
    plan = FL.valid_predictions(FL.decode_predictions(messages)).select(
        "partition", "offset", "arrival_ts", "MID", F.col("rul_pred").alias("rul")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        earlier = [i for i in committed_batches(spark, snapshots) if i < batch_id]
        rows = batch
        if earlier:
            rows = spark.read.parquet(_batch_dir(spark, snapshots, earlier[-1])).unionByName(batch)
        top = rows.orderBy(*[F.col(c).desc() for c in FL.ARRIVAL]).limit(keep)
        top.write.mode("errorifexists").parquet(_new_attempt(snapshots, batch_id))

    return _start(plan, publish, checkpoint, trigger, "append")


def read_recent_history(spark: SparkSession, snapshots: str) -> DataFrame:
    """The newest rolling snapshot (empty before the first batch)."""
    ids = committed_batches(spark, snapshots)
    if ids:
        return spark.read.parquet(_batch_dir(spark, snapshots, ids[-1]))
    return spark.createDataFrame([], "partition int, offset bigint, arrival_ts timestamp, MID string, rul double")


def message_rate_windows(messages: DataFrame, watermark: str = "2 minutes") -> DataFrame:
    """Messages and distinct sequence numbers per motor per tumbling minute of arrival.

    The watermark bounds the state: a minute is final once arrivals have
    moved ``watermark`` past its end.  Create times lag by at most 30 s, so
    the default keeps every message.  Distinct counts use a set per motor and
    minute, which holds at most the minute's messages.
    """
    ids = R.motor_ids(messages).withWatermark("arrival_ts", watermark)
    return ids.groupBy("MID", F.window("arrival_ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.size(F.collect_set("seq_id")).cast("long").alias("distinct_seq"),
    ).select("MID", F.col("w.start").alias("window_start"), "messages", "distinct_seq")


def start_message_rates(
    messages: DataFrame, sink: str, checkpoint: str, watermark: str = "2 minutes", trigger: str = "5 seconds"
) -> StreamingQuery:
    """Emit each motor-minute once it can no longer change (append mode)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                batch.write.mode("errorifexists").parquet(_new_attempt(sink, batch_id))
        finally:
            batch.unpersist()

    return _start(message_rate_windows(messages, watermark), publish, checkpoint, trigger, "append")


def may_have_dropped(query: StreamingQuery) -> bool:
    """Whether a query dropped rows as late, or had micro-batches, perhaps in an earlier run, that it does not report on.

    The watermark follows the topic partition read first, so messages of
    partitions read after it can be late.
    """
    reports = query.recentProgress
    if not reports:
        return True
    dropped = sum(s["numRowsDroppedByWatermark"] for r in reports for s in r["stateOperators"])
    return dropped > 0 or reports[-1]["batchId"] >= len({r["batchId"] for r in reports})


def open_since(query: StreamingQuery, window_seconds: int = 60):
    """Earliest arrival time that can still belong to a window the query has not emitted.

    A window ``[s, s + width)`` is emitted once the watermark passes its end,
    so only windows starting after ``watermark - width`` can still be open.
    Returns a UTC ``datetime``, or None when the query reported no watermark.
    """
    import datetime as dt

    marks = [
        p.get("eventTime", {}).get("watermark")
        for p in (query.recentProgress or [])
        if p.get("eventTime", {}).get("watermark")
    ]
    if not marks:
        return None
    last = dt.datetime.strptime(marks[-1], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
    return last - dt.timedelta(seconds=window_seconds)


def read_message_rates(spark: SparkSession, sink: str, open_windows: DataFrame | None = None) -> DataFrame:
    """Emitted motor-minutes, plus ``open_windows`` not emitted yet when given.

    At the end of a finite replay the last minutes are still inside the
    watermark; ``open_windows`` (the same aggregation run in batch) supplies
    exactly the keys the stream has not emitted.
    """
    ids = committed_batches(spark, sink)
    cols = "MID string, window_start timestamp, messages bigint, distinct_seq bigint"
    emitted = (
        read_batches(spark, sink, ids).select("MID", "window_start", "messages", "distinct_seq")
        if ids
        else spark.createDataFrame([], cols)
    )
    if open_windows is None:
        return emitted
    pending = open_windows.join(emitted.select("MID", "window_start"), ["MID", "window_start"], "left_anti")
    return emitted.unionByName(pending.select(*emitted.columns))


__all__ = [
    "committed_batches",
    "compact_fleet_state",
    "counter_updates",
    "may_have_dropped",
    "message_rate_windows",
    "read_batches",
    "read_counters",
    "read_fleet_state",
    "read_message_rates",
    "read_recent_history",
    "scored_predictions",
    "start_counters",
    "start_fleet_state",
    "start_message_rates",
    "start_recent_history",
    "start_scoring",
    "state_updates",
]
