"""Plan properties that matter at scale: no single-task stages over raw rows, hot keys split."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleet_health.operators import history as H
from fleet_health.operators.ordered import BUCKET, assign_buckets
from fleet_health.plans import fleet as fleet_plans
from fleet_health.plans import history as history_plans
from helpers import history_rows


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segmentation_has_no_single_partition_stage(spark, data_root):
    df = history_plans.segment_runs(spark, f"{data_root}/sf0.01")
    plan = executed(df)
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_one_hot_file_spreads_over_many_buckets(spark):
    # One made-up file holding every row: the range buckets must still split it.
    rows = [(i, f"2025-03-{1 + i // 1440:02d} {(i // 60) % 24:02d}:{i % 60:02d}:00", str(1000 - i % 500)) for i in range(4000)]
    keyed = H.with_series_key(history_rows(spark, rows))
    b = assign_buckets(keyed, ["source"], H.series_order(), 8)
    sizes = [r["n"] for r in b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 8
    assert max(sizes) < 4000 / 2


def test_fleet_state_is_a_partial_aggregate(spark, data_root):
    plan = executed(fleet_plans.latest_state(spark, f"{data_root}/sf0.01"))
    assert "partial_max_by" in plan or "partial_" in plan
    assert "SinglePartition" not in plan


def test_recent_predictions_is_a_bounded_top_n(spark, data_root):
    df = fleet_plans.recent_predictions(spark, f"{data_root}/sf0.01")
    plan = executed(df)
    assert "TakeOrderedAndProject" in plan or "limit=100" in plan
