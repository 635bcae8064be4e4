"""Reports on the deployed models against counting scored rows one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from fleet_health import schema as S
from fleet_health.operators import judging as J
from fleet_health.operators import models as M
from fleet_health.plans import judging, readings_sql

SENSORS = ["sensor_00", "sensor_01", "sensor_02"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_live_errors_equal_their_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(judging.live_forecast_error(spark, folder), folder, readings_sql.LIVE_FORECAST_ERROR_SQL, digits=7)


def scored_rows(spark):
    # Made-up scores of three runs; the last one is still going on.
    rows = [
        ("f", "M9", 120.0, 0.0, "normal", 100.0), ("f", "M9", 20.0, 1.0, "broken", 30.0), ("f", "M9", 10.0, 1.0, "broken", 5.0),
        ("f", "M9", 60.0, 0.0, "broken", 60.0), ("f", "M10", 90.0, 0.0, "normal", 80.0), ("f", "M10", 5.0, 1.0, "normal", 80.0),
        ("f", "M11", 70.0, 0.0, "normal", 70.0), ("g", "M1", 70.0, 0.0, "normal", 70.0),
    ]
    return spark.createDataFrame(rows, f"source string, machine_id string, {S.HOURS} double, {S.FAILURE_LABEL} double, status_label string, rul_pred double")


def test_alarms_and_errors_of_finished_runs(spark):
    assert {tuple(r) for r in J.failure_alarms(scored_rows(spark)).collect()} == {("f", "M9", 4, 2, 2, 1, 20.0), ("f", "M10", 2, 1, 0, 0, None)}
    assert {tuple(r) for r in J.forecast_errors(scored_rows(spark)).collect()} == {
        ("f", "M9", "normal", 1, -20.0, 20.0), ("f", "M9", "critical", 2, 2.5, 7.5), ("f", "M9", "warning", 1, 0.0, 0.0),
        ("f", "M10", "warning", 1, -10.0, 10.0), ("f", "M10", "critical", 1, 75.0, 75.0),
    }


def test_outage_equals_scoring_with_the_sensor_set_to_zero(spark):
    # Made-up readings: hours follow the first sensor, the last one is constant.
    rows = [(float(i % 23), float(i % 7), 4.0, 10.0 * (i % 23) + i % 3) for i in range(200)]
    test = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*SENSORS, S.HOURS]))
    model = M.fit_rul(test, SENSORS, "forest", numTrees=5, maxDepth=4)
    got = {r["sensor"]: r for r in J.outage_impact(test, model, SENSORS).collect()}
    assert list(got) == SENSORS
    whole = M.r2_score(model.transform(test), S.HOURS, M.prediction_col(model)).first()["r2"]
    for name in SENSORS:
        without = M.r2_score(model.transform(test.withColumn(name, F.lit(0.0))), S.HOURS, M.prediction_col(model)).first()["r2"]
        assert (got[name]["test_rows"], got[name]["r2"], got[name]["r2_without"]) == (200, pytest.approx(whole), pytest.approx(without))
    assert got["sensor_02"]["r2_without"] == pytest.approx(whole) and got["sensor_00"]["r2_without"] < whole - 0.5
    nothing = J.outage_impact(test.limit(0), model, SENSORS).collect()
    assert [tuple(r) for r in nothing] == [(s, 0, None, None) for s in SENSORS]
