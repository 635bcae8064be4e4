"""Whole-table jobs without a fixed result: laws, floors and exact re-computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.operators import fleet as FL
from fleet_health.plans import fleet, history, training
from compare import duck_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_feature_columns_are_the_sensors_in_order(spark, folder):
    rows = history.feature_columns(spark, folder).orderBy("position").collect()
    assert [r["name"] for r in rows] == S.SENSORS
    assert [r["position"] for r in rows] == list(range(1, 51))


def test_deployed_models_learn_and_reload(spark, folder):
    rul = training.train_rul_forest(spark, folder).first()
    assert rul["r2"] > 0.9
    fail = training.train_failure_classifier(spark, folder).first()
    assert fail["accuracy"] > fail["majority_rate"]
    assert rul["train_rows"] + rul["test_rows"] == training.capped_rows(spark, folder).count()


def test_linear_model_equals_least_squares_on_the_split(spark, folder):
    compared = {r["model"]: r for r in training.compare_rul_models(spark, folder).collect()}
    tagged, train, test = training._train_test(spark, folder)
    tr = np.array(train.select(*S.SENSORS, S.HOURS).collect(), dtype=float)
    te = np.array(test.select(*S.SENSORS, S.HOURS).collect(), dtype=float)
    tagged.unpersist()
    sd = tr[:, :-1].std(axis=0, ddof=1)
    keep = sd > 0
    design = np.column_stack([np.ones(len(tr)), tr[:, :-1][:, keep] / sd[keep]])
    coef, *_ = np.linalg.lstsq(design, tr[:, -1], rcond=None)
    pred = np.column_stack([np.ones(len(te)), te[:, :-1][:, keep] / sd[keep]]) @ coef
    y = te[:, -1]
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert abs(compared["linear"]["r2"] - r2) < 1e-4
    assert set(compared) == {"linear", "forest", "gbt"}


def test_linear_coefficients_equal_least_squares(spark, folder):
    got = {r["term"]: r["coefficient"] for r in training.linear_coefficients(spark, folder).collect()}
    rows = np.array(history.complete_rows(spark, folder).select(*S.SENSORS, S.HOURS).collect(), dtype=float)
    x, y = rows[:, :-1], rows[:, -1]
    sd = x.std(axis=0, ddof=1)
    keep = sd > 0
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x[:, keep] / sd[keep]]), y, rcond=None)
    names = [n for n, k in zip(S.SENSORS, keep) if k]
    largest = np.abs(coef[1:]).max()
    assert abs(got["intercept"] - coef[0]) <= 1e-4 * abs(coef[0])
    for name, value in zip(names, coef[1:]):
        assert abs(got[name] - value) <= max(1e-4 * abs(value), 1e-6 * largest)
    assert all(got[n] == 0.0 for n, k in zip(S.SENSORS, keep) if not k)


def test_split_by_run_keeps_runs_whole(spark, folder):
    row = training.train_rul_forest_by_run(spark, folder).first()
    runs = training.split_by_run(spark, folder)
    assert runs.groupBy("source", "machine_id").count().where(F.col("count") > 1).count() == 0
    sides = {r["split"]: r for r in runs.groupBy("split").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("runs")).collect()}
    assert row["train_rows"] == sides["train"]["rows"] and row["test_runs"] == sides["test"]["runs"]


def test_encoded_predictions_decode_back(spark, folder):
    encoded = fleet.encode_predictions(spark, folder)
    envelope = encoded.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"),
    )
    back = FL.decode_predictions(envelope).select("partition", "offset", "MID", "timestamp", "status_label", "rul_pred")
    valid = fleet.valid_predictions(spark, folder).select(*back.columns)
    assert back.exceptAll(valid).isEmpty() and valid.exceptAll(back).isEmpty()


def test_quantiles_are_values_within_the_rank_error(spark, folder):
    got = {r["sensor"]: r for r in history.approx_sensor_quantiles(spark, folder).collect()}
    for sensor in ("sensor_00", "sensor_27", "sensor_50"):
        cols, values = duck_rows(
            folder,
            f"""SELECT v FROM (SELECT TRY_CAST(trim({sensor}) AS DOUBLE) AS v FROM sensor_history)
                WHERE v IS NOT NULL AND NOT isnan(v)""",
        )
        xs = np.sort(np.array([v for (v,) in values]))
        n = len(xs)
        assert got[sensor]["n"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got[sensor][name]
            assert q in set(xs.tolist())
            below, upto = np.searchsorted(xs, q, "left"), np.searchsorted(xs, q, "right")
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n
