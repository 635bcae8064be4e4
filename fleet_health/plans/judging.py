"""Jobs that judge the deployed models on the history and on what they published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_health import schema as S
from fleet_health.operators import history as H
from fleet_health.operators import judging as J
from fleet_health.operators import models as M
from fleet_health.operators import sampling as SP
from fleet_health.plans.fleet import accepted
from fleet_health.plans.history import complete_rows, history, prepared
from fleet_health.plans.training import saved_models
from fleet_health.sources import tables as T


def _scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with known hours left, with their run and what both saved models say."""
    rows = H.fill_missing(J.known_hours(prepared(spark, data_dir)), S.SENSORS, 0.0)
    return M.score(rows, *saved_models(spark, data_dir))


def failure_alarm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished machine run: warned in time or not, how early, and false alarms."""
    return J.failure_alarms(_scored_history(spark, data_dir))


def run_length_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished machine run and hours-left band: error of the predicted hours left."""
    return J.forecast_errors(_scored_history(spark, data_dir))


def sensor_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out R squared of the deployed forest with each sensor silent in turn."""
    rul_model, _ = saved_models(spark, data_dir)
    _, test = SP.split_pair(SP.split_rows(complete_rows(spark, data_dir)))
    return J.outage_impact(test, rul_model)


def live_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: error of the published predictions against the replayed history's true hours left."""
    commands = T.load_table(spark, data_dir, "motor_commands")
    return J.live_errors(commands, accepted(spark, data_dir), history(spark, data_dir))
