"""Motor replay service: the motor registry and bulk backfills of history slices.

A motor replays lines ``start_line``..``end_line`` of one history file as
reading messages.  Start and stop commands drive it: a start while running
is ignored, and so is a stop while stopped.  Because a start leaves a motor
running and a stop leaves it stopped whether or not the command was
accepted, a command is accepted exactly when the motor's previous command
was of the other kind (or, for a start, when there is none).  That turns the
state machine into a ``lag`` over each motor's commands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.functions.columns import parse_number
from fleet_health.operators.history import number_rows
from fleet_health.operators.ordered import broadcast_if_small, with_previous
from fleet_health.operators.slices import number_series, time_slices


def accepted_commands(commands: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Commands with ``motor_id`` trimmed and an ``accepted`` flag, in command order per motor.

    The previous command per motor comes from ``with_previous``, a two-level
    scan, so a motor with a very long command log does not gather in one
    task.
    """
    keyed = commands.withColumn("motor_id", F.trim(F.col("motor_id")))
    prev_cmd = with_previous(
        keyed, "cmd", [F.col("command_offset").asc()], ["motor_id"], name="_prev_cmd", num_buckets=num_buckets
    )
    prev = F.col("_prev_cmd")
    accepted = (
        (F.col("cmd") == "start") & (prev.isNull() | (prev != "start"))
    ) | ((F.col("cmd") == "stop") & (prev == "start"))
    return prev_cmd.withColumn("accepted", F.coalesce(accepted, F.lit(False))).drop("_prev_cmd")


def motor_registry(commands: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """One row per motor with at least one accepted start.

    Holds the last accepted start's file, line range and time, whether the
    motor is running, when it was stopped (null while running) and how many
    starts were accepted.  Inverted ranges are kept as sent.
    """
    acc = accepted_commands(commands, num_buckets).where(F.col("accepted"))
    start = F.col("cmd") == "start"
    stop = F.col("cmd") == "stop"
    agg = acc.groupBy("motor_id").agg(
        F.max_by(
            F.struct("command_offset", "csv_file", "start_line", "end_line", "issued_at"),
            F.when(start, F.col("command_offset")),
        ).alias("_start"),
        F.max_by(F.struct("command_offset", "issued_at"), F.when(stop, F.col("command_offset"))).alias("_stop"),
        F.count_if(start).alias("starts"),
    )
    agg = agg.where(F.col("starts") > 0)
    stopped = F.col("_stop").isNotNull() & (F.col("_stop.command_offset") > F.col("_start.command_offset"))
    return agg.select(
        "motor_id",
        (~stopped).alias("running"),
        F.col("_start.csv_file").alias("csv_file"),
        F.col("_start.start_line").alias("start_line"),
        F.col("_start.end_line").alias("end_line"),
        F.col("_start.issued_at").alias("started_at"),
        F.when(stopped, F.col("_stop.issued_at")).alias("stopped_at"),
        F.col("starts").cast("long").alias("starts"),
    )


def backfill_requests(commands: DataFrame) -> DataFrame:
    """Distinct (motor, file, first line, last line) of start commands; motor trimmed."""
    return (
        commands.where(F.col("cmd") == "start")
        .select(
            F.trim(F.col("motor_id")).alias("MID"),
            "csv_file",
            "start_line",
            "end_line",
        )
        .distinct()
    )


def backfill_readings(
    requests: DataFrame,
    numbered_history: DataFrame,
    sensors: Sequence[str] | None = None,
    max_broadcast_rows: int = 100_000,
) -> DataFrame:
    """Readings for every requested history slice: one row per existing line in range.

    ``numbered_history`` carries ``row_num`` (the line number) per source.
    The join matches a request to its file and keeps lines in range: an
    equi-join on the file plus a range filter.  The request list is
    broadcast when its counted size is small, so a file holding a large share
    of the history is never gathered in one task; above that size the join
    is a sort-merge join whose hot files adaptive execution splits.
    """
    names = list(S.SENSORS if sensors is None else sensors)
    lines = numbered_history.select(
        F.col(S.SOURCE).alias("csv_file"),
        F.col("row_num").alias("seq_id"),
        S.TIMESTAMP,
        *[parse_number(s).alias(s) for s in names],
    )
    req = requests.where(F.col("start_line") <= F.col("end_line"))
    joined = lines.join(broadcast_if_small(req, max_broadcast_rows), "csv_file", "inner")
    return joined.where(F.col("seq_id").between(F.col("start_line"), F.col("end_line"))).select(
        "MID", F.col("seq_id").cast("long").alias("seq_id"), S.TIMESTAMP, *names
    )


def slice_history(
    numbered_history: DataFrame,
    mid: str,
    csv_file: str,
    start_line: int,
    end_line: int,
    sensors: Sequence[str] | None = None,
) -> DataFrame:
    """Readings for one motor replaying lines ``start_line``..``end_line`` of one file, each once."""
    spark = numbered_history.sparkSession
    request = spark.createDataFrame(
        [(mid, csv_file, start_line, end_line)], "MID string, csv_file string, start_line bigint, end_line bigint"
    )
    return backfill_readings(request, numbered_history, sensors)


def requested_files(history: DataFrame, requests: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """History rows of the files some request names, whole files kept.

    Line numbers need every line of a file, so files are kept or dropped
    whole; files nobody asked for are never numbered.
    """
    files = broadcast_if_small(requests.select("csv_file").distinct(), max_broadcast_rows)
    return history.join(files, history[S.SOURCE] == files["csv_file"], "left_semi")


def numbered_lines(history: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """History rows with their 1-based line number in series order per file."""
    return number_rows(history, num_buckets)


def by_session(commands: DataFrame, events: DataFrame, num_buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Give each event the replay session of its motor during which it arrived.

    ``events`` has MID (trimmed) and arrival_ts.  Sessions are the accepted
    start commands.  An event belongs to its motor's latest session started
    by then, of sessions started together to the one commanded last, even
    after a stop.  Returns (sessions, events), both with ``session``, which
    names a session within its MID; events before the first session have one
    that no session has.

    Sessions and events are put in one series per motor, in which every
    session starts a stretch (see ``slices``): a motor is never gathered in
    one task, and no event is compared with more than one session.
    """
    starts = accepted_commands(commands).where("accepted and cmd = 'start'")
    given = starts.select(F.col("motor_id").alias("MID"), F.col("issued_at").alias("arrival_ts"), F.struct(*starts.columns).alias("_start"))
    series = given.unionByName(events, allowMissingColumns=True)
    starts_here = F.col("_start").isNotNull()
    order = [F.col("arrival_ts").asc(), starts_here.desc(), F.col("_start.command_offset").asc()]
    numbered = number_series(series, ["MID"], order, time_slices("arrival_ts"), starts_here, lambda _, now: now, num_buckets)
    numbered = numbered.withColumn("session", F.col("_stretch"))
    sessions = numbered.where(starts_here).select("MID", "session", "_start.*")
    return sessions.drop("motor_id"), numbered.where(~starts_here).select("session", *events.columns)


def replay_sessions(commands: DataFrame, readings: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Per accepted start command, which requested history lines were sent and how much was resent.

    ``readings`` has MID (trimmed), seq_id and arrival_ts; see ``by_session``
    for the session of a reading.
    """
    sessions, sent = by_session(commands, readings.select("MID", "arrival_ts", "seq_id"), num_buckets)
    lines = sent.groupBy("MID", "session", "seq_id").agg(F.count(F.lit(1)).alias("sent"))
    joined = sessions.join(lines, ["MID", "session"], "left")
    wanted = F.coalesce(F.col("seq_id").between(F.col("start_line"), F.col("end_line")), F.lit(False))
    requested = F.greatest(F.col("end_line") - F.col("start_line") + 1, F.lit(0))
    times = F.coalesce("sent", F.lit(0))
    return joined.groupBy(
        "command_offset", F.col("MID").alias("motor_id"), F.col("issued_at").alias("started_at"),
        F.when(F.col("start_line").isNull() | F.col("end_line").isNull(), 0).otherwise(requested).cast("long").alias("requested_lines"),
    ).agg(
        F.sum(times).alias("messages"),
        F.count_if(wanted).alias("lines_sent"),
        F.sum(F.when(wanted, times - 1).otherwise(0)).alias("resends"),
        F.sum(F.when(wanted, 0).otherwise(times)).alias("outside"),
    )


__all__ = [
    "accepted_commands",
    "backfill_readings",
    "backfill_requests",
    "by_session",
    "motor_registry",
    "numbered_lines",
    "replay_sessions",
    "requested_files",
    "slice_history",
]
