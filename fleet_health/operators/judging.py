"""How the deployed models do where it matters: by run, by band, without a sensor, on live predictions.

Rows are scored where they lie and only sums per run, band or sensor are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.functions.columns import health_band, parse_number
from fleet_health.operators.models import prediction_col
from fleet_health.operators.motors import by_session

CRITICAL = 50.0


def known_hours(prepared: DataFrame) -> DataFrame:
    """Prepared rows whose true hours left are a number."""
    return prepared.where(F.col(S.HOURS).isNotNull() & ~F.isnan(S.HOURS))


def finished_runs(per_run: DataFrame) -> DataFrame:
    """Rows of runs that ended, which is all but the last run of each file.

    ``per_run`` has source, machine_id and few rows for each run.  It must
    hold every file's last run.
    """
    number = F.substring(S.MACHINE_ID, 2, 20).cast("long")
    last = F.max(number).over(Window.partitionBy(S.SOURCE))
    return per_run.withColumn("_last", last).where(number < F.col("_last")).drop("_last")


def failure_alarms(scored: DataFrame) -> DataFrame:
    """Per finished run, whether the classifier warned before the failure, how early, and how often in vain.

    ``scored`` has the prepared columns of rows with known hours and
    ``status_label``.
    """
    alarm, due = F.col("status_label") == "broken", F.col(S.FAILURE_LABEL) == 1
    per_run = scored.groupBy(S.SOURCE, S.MACHINE_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(due).alias("failure_rows"),
        F.count_if(alarm & due).alias("caught"),
        F.count_if(alarm & ~due).alias("false_alarms"),
        F.max(F.when(alarm & due, F.col(S.HOURS))).alias("lead_hours"),
    )
    return finished_runs(per_run)


def _errors(predicted: Column, true: Column) -> list[Column]:
    error = predicted - true
    return [F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error")]


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Per finished run and band of true hours left, how far the predicted hours lie from the true ones."""
    band = health_band(S.HOURS).alias("band")
    per_band = scored.groupBy(S.SOURCE, S.MACHINE_ID, band).agg(
        F.count(F.lit(1)).alias("rows"), *_errors(F.col("rul_pred"), F.col(S.HOURS))
    )
    return finished_runs(per_band)


def outage_impact(test: DataFrame, model: PipelineModel, sensors: Sequence[str] | None = None, fill: float = 0.0) -> DataFrame:
    """R squared of a RUL model with all sensors, and with each one lost in turn.

    A lost sensor counts as ``fill``.  Each row is scored once as it is and
    once for each sensor, in the task that read it.  Null when the hours
    have no spread.
    """
    names = list(S.SENSORS if sensors is None else sensors)
    assemble, rest = model.stages[0], PipelineModel(model.stages[1:])
    vector, places = assemble.getOutputCol(), {n: i for i, n in enumerate(assemble.getInputCols())}
    lost = F.explode(F.array(F.lit(""), *map(F.lit, names))).alias("lost")
    cases = assemble.transform(test).select(S.HOURS, vector_to_array(vector).alias("sent"), lost)
    place = F.create_map(*[F.lit(x) for pair in [("", -1), *places.items()] for x in pair])[F.col("lost")]
    cases = cases.select(S.HOURS, "lost", "sent", place.alias("place"))
    got = F.transform("sent", lambda x, i: F.when(i == F.col("place"), fill).otherwise(x))
    cases = cases.select(S.HOURS, "lost", array_to_vector(got).alias(vector))
    y = F.col(S.HOURS)
    squared = F.pow(y - F.col(prediction_col(model)), F.lit(2))
    per_case = rest.transform(cases).groupBy("lost").agg(
        F.count(F.lit(1)).alias("test_rows"), (1 - F.try_divide(F.sum(squared), F.var_pop(y) * F.count(y))).alias("r2")
    )
    every = test.sparkSession.createDataFrame([(n, i) for i, n in enumerate(["", *names])], "lost string, position int")
    per_case = every.join(per_case, "lost", "left")
    all_sent = F.max(F.when(F.col("position") == 0, F.col("r2"))).over(Window.partitionBy())  # over one row for each sensor
    out = per_case.withColumn("r2_without", F.col("r2")).withColumn("r2", all_sent).where("position > 0").orderBy("position")
    return out.select(F.col("lost").alias("sensor"), F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "r2", "r2_without")


def live_errors(commands: DataFrame, predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Per machine, how published predictions compare with the true hours of the replayed history line.

    The session of a prediction names the file (see ``by_session``), and the
    line is found by its timestamp; of several such lines the one with the
    least hours counts.  ``missed`` are critical states not predicted,
    ``false_alarms`` critical predictions of other states.  Equal predictions
    are counted before they are looked up, so a motor that resends its last
    line for days costs one lookup.
    """
    events = predictions.select(F.trim("MID").alias("MID"), "arrival_ts", F.trim("timestamp").alias("timestamp"), "rul_pred")
    sessions, arrived = by_session(commands, events)
    counted = arrived.groupBy("MID", "session", "timestamp", "rul_pred").agg(F.count(F.lit(1)).alias("times"))
    placed = counted.join(sessions.select("MID", "session", F.col("csv_file").alias(S.SOURCE)), ["MID", "session"], "left")
    rul = parse_number(S.RUL)
    lines = history.where(S.TIMESTAMP + " is not null").groupBy(S.SOURCE, F.trim(S.TIMESTAMP).alias("timestamp"))
    hours = lines.agg(F.min(F.when(~F.isnan(rul), rul)).alias("hours"))
    known = placed.join(hours, [S.SOURCE, "timestamp"], "left")
    checked = F.col("hours").isNotNull() & ~F.isnan("rul_pred")
    error, times = F.col("rul_pred") - F.col("hours"), F.col("times")
    total = F.sum(F.when(checked, times).otherwise(0))
    predicted, true = F.col("rul_pred") < CRITICAL, F.col("hours") < CRITICAL

    def count(condition: Column) -> Column:
        return F.sum(F.when(checked & condition, times).otherwise(0))

    return known.groupBy("MID").agg(
        F.sum(times).alias("predictions"),
        total.alias("checked"),
        F.try_divide(F.sum(F.when(checked, error * times)), total).alias("mean_error"),
        F.try_divide(F.sum(F.when(checked, F.abs(error) * times)), total).alias("mean_abs_error"),
        count(true & ~predicted).alias("missed"),
        count(predicted & ~true).alias("false_alarms"),
    )
