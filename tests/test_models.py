"""Model pipelines: fit, save and reload, chained scoring and least squares."""

from __future__ import annotations

import random
import tempfile

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fleet_health.operators import models as M

FEATURES = ["s1", "s2", "s3"]


def training_rows(spark, n=400):
    # Made-up sensor values with a known linear RUL, for the tests only.
    rng = random.Random(11)
    rows = []
    for i in range(n):
        s1, s2 = rng.uniform(0, 10), rng.uniform(0, 5)
        hours = 3 * s1 - 2 * s2 + 7 + rng.gauss(0, 0.01)
        rows.append((str(i), s1, s2, 4.0, hours, 1.0 if hours < 10 else 0.0))
    return spark.createDataFrame(
        rows, "k string, s1 double, s2 double, s3 double, hours_remaining_healthy double, machine_failure_in_24hrs double"
    )


def test_saved_models_predict_the_same(spark):
    df = training_rows(spark)
    rul = M.fit_rul(df, FEATURES, "forest", numTrees=20, maxDepth=8, featureSubsetStrategy="all")
    fail = M.fit_failure(df, FEATURES, numTrees=5, maxDepth=4)
    root = tempfile.mkdtemp(prefix="fleet-models-")
    M.save_model(rul, f"{root}/rul")
    M.save_model(fail, f"{root}/fail")
    assert M.same_predictions(rul, M.load_model(f"{root}/rul"), df, "k")
    assert M.same_predictions(fail, M.load_model(f"{root}/fail"), df, "k")
    r2 = M.r2_score(rul.transform(df), "hours_remaining_healthy", M.prediction_col(rul)).first()["r2"]
    assert r2 > 0.8
    acc = M.accuracy_score(fail.transform(df), "machine_failure_in_24hrs", M.prediction_col(fail)).first()
    assert acc["accuracy"] > acc["majority_rate"]


def test_chained_scoring_needs_no_shuffle(spark):
    df = training_rows(spark)
    rul = M.fit_rul(df, FEATURES, "linear")
    fail = M.fit_failure(df, FEATURES, numTrees=3, maxDepth=3)
    scored = M.score(df.select("k", *FEATURES), rul, fail)
    assert scored.columns == ["k", *FEATURES, "status_label", "rul_pred"]
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert {r["status_label"] for r in scored.collect()} <= {"normal", "broken"}


def test_linear_coefficients_match_least_squares(spark):
    df = training_rows(spark)
    scaled = M.scale_features(df, FEATURES, "scaled")
    coef = {r["term"]: r["coefficient"] for r in M.linear_coefficients(scaled, FEATURES, "hours_remaining_healthy", "scaled").collect()}
    x = np.array([r["a"] for r in scaled.select(vector_to_array("scaled").alias("a")).collect()])
    y = np.array([r["hours_remaining_healthy"] for r in scaled.select("hours_remaining_healthy").collect()])
    design = np.column_stack([np.ones(len(y)), x[:, :2]])
    sol, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.isclose(coef["intercept"], sol[0], rtol=1e-6)
    assert np.isclose(coef["s1"], sol[1], rtol=1e-6) and np.isclose(coef["s2"], sol[2], rtol=1e-6)
    assert coef["s3"] == 0.0


def test_scaling_is_unit_sample_std_without_centring(spark):
    df = training_rows(spark, 50)
    scaled = M.scale_features(df, FEATURES, "scaled").select("s1", vector_to_array("scaled").alias("v"))
    rows = scaled.collect()
    s1 = np.array([r["s1"] for r in rows])
    got = np.array([r["v"][0] for r in rows])
    assert np.allclose(got, s1 / s1.std(ddof=1))
    assert all(r["v"][2] == 0.0 for r in rows)
    assert scaled.where(F.col("v")[0] < 0).count() == 0


def test_model_set_round_trip(spark):
    df = training_rows(spark, 100)
    models = {
        "forest_rul": M.fit_rul(df, FEATURES, "linear"),
        "forest_failure": M.fit_failure(df, FEATURES, numTrees=2, maxDepth=2),
    }
    root = tempfile.mkdtemp(prefix="fleet-models-")
    M.save_models(models, root)
    loaded = M.load_models(root)
    assert set(loaded) == set(models)
    for name, model in models.items():
        assert M.same_predictions(model, loaded[name], df, "k")
