"""Streaming jobs run over a topic table until it is drained, returning their final result.

A deployment starts the same queries with a processing-time trigger against
Kafka; these entry points replay a file-backed topic with an
``availableNow`` trigger so the final result can be read back and checked.
Checkpoints and output go to the folder ``output``: a later call with the same
one goes on where the earlier one stopped.  Without it each call starts anew
in a fresh folder under the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.plans.training import saved_models
from fleet_health.sources import messages as MSG
from fleet_health.sources.storage import new_output_dir
from fleet_health.streaming import jobs as J


def _topic(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _scoring(spark: SparkSession, data_dir: str, out: str, starting_offsets: str) -> str:
    """Score what the reading topic holds and has not been scored yet; returns the prediction topic."""
    topic = f"{out}/predictions"
    stream = MSG.spread_messages(MSG.stream_messages(spark, _topic(data_dir, "reading_messages"), starting_offsets))
    J.start_scoring(stream, *saved_models(spark, data_dir), topic, f"{out}/checkpoint", "availableNow").awaitTermination()
    return topic


def score_readings_stream(
    spark: SparkSession, data_dir: str, starting_offsets: str = "earliest", output: str | None = None
) -> DataFrame:
    """Score the reading stream with both saved models; return the published predictions decoded."""
    topic = _scoring(spark, data_dir, output or new_output_dir(spark, "score_readings_stream"), starting_offsets)
    return MSG.decoded_prediction_values(MSG.read_messages(spark, topic))


def live_fleet_monitor(spark: SparkSession, data_dir: str, starting_offsets: str = "earliest", output: str | None = None) -> DataFrame:
    """The whole live path: score readings, publish the predictions, keep each machine's state from the topic.

    Two queries with a checkpoint each, joined by the prediction topic only.
    In a deployment both run side by side; here the second drains what the
    first has published.
    """
    out = output or new_output_dir(spark, "live_fleet_monitor")
    published = MSG.stream_messages(spark, _scoring(spark, data_dir, out, starting_offsets))
    J.start_fleet_state(published, f"{out}/snapshots", f"{out}/state_checkpoint", "availableNow").awaitTermination()
    return J.read_fleet_state(spark, f"{out}/snapshots")


def fleet_state_stream(
    spark: SparkSession, data_dir: str, starting_offsets: str = "earliest", output: str | None = None
) -> DataFrame:
    """Fleet state kept live from the prediction stream; the final state per machine."""
    out = output or new_output_dir(spark, "fleet_state_stream")
    stream = MSG.stream_messages(spark, _topic(data_dir, "prediction_messages"), starting_offsets)
    q = J.start_fleet_state(stream, f"{out}/snapshots", f"{out}/checkpoint", "availableNow")
    q.awaitTermination()
    return J.read_fleet_state(spark, f"{out}/snapshots")


def fleet_counters_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Accepted messages and last arrival, kept live from the prediction stream."""
    out = output or new_output_dir(spark, "fleet_counters_stream")
    stream = MSG.stream_messages(spark, _topic(data_dir, "prediction_messages"))
    q = J.start_counters(stream, f"{out}/snapshots", f"{out}/checkpoint", "availableNow")
    q.awaitTermination()
    return J.read_counters(spark, f"{out}/snapshots")


def recent_history_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rolling snapshot of the last 1,000 accepted predictions from the prediction stream."""
    out = output or new_output_dir(spark, "recent_history_stream")
    stream = MSG.stream_messages(spark, _topic(data_dir, "prediction_messages"))
    q = J.start_recent_history(stream, f"{out}/snapshots", f"{out}/checkpoint", 1000, "availableNow")
    q.awaitTermination()
    return J.read_recent_history(spark, f"{out}/snapshots")


def motor_message_rates(
    spark: SparkSession, data_dir: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages and distinct lines per motor per minute of arrival, from the reading stream.

    The stream emits each minute once the watermark has passed it; when the
    replay ends, the minutes still open are completed from the same
    aggregation in batch, over only the messages that arrived after the
    final watermark less one minute (the filter reaches the scan).  If the
    stream may have left out late messages, as when topic partitions are read
    one after another, all minutes are counted anew, so none is lost.
    """
    out = output or new_output_dir(spark, "motor_message_rates")
    topic = _topic(data_dir, "reading_messages")
    stream = MSG.stream_messages(spark, topic, max_files_per_trigger=max_files_per_trigger)
    q = J.start_message_rates(stream, f"{out}/windows", f"{out}/checkpoint", trigger="availableNow")
    q.awaitTermination()
    tail = MSG.read_messages(spark, topic)
    if J.may_have_dropped(q):
        return J.message_rate_windows(tail)
    since = J.open_since(q)
    if since is not None:
        tail = tail.where(F.col("timestamp") >= F.lit(since))
    return J.read_message_rates(spark, f"{out}/windows", J.message_rate_windows(tail))
