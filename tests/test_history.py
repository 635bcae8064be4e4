"""Segmentation, numbering, labels and cleaning of sensor histories."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.functions.columns import parse_number
from fleet_health.operators import history as H
from fleet_health.plans import history as plans
from fleet_health.plans import history_sql as SQL
from helpers import history_rows
from compare import assert_same

# Ten readings covering the reset and label rules: first row, exclusive
# horizon, label before rounding, a rise of exactly one hour, a null that
# hides a jump, and two real resets.
EDGE = [
    (0, "2025-03-01 00:00:00", "25.0"),
    (1, "2025-03-01 01:00:00", "24.0"),
    (2, "2025-03-01 02:00:00", "23.9996"),
    (3, "2025-03-01 03:00:00", "0.0"),
    (4, "2025-03-01 04:00:00", "1.0"),
    (5, "2025-03-01 05:00:00", "2.5"),
    (6, "2025-03-01 06:00:00", None),
    (7, "2025-03-01 07:00:00", "90.0"),
    (8, "2025-03-01 08:00:00", "89.0"),
    (9, "2025-03-01 09:00:00", "200.0"),
]
EXPECTED_FLAGS = [0, 0, 0, 0, 0, 1, 0, 0, 0, 1]
EXPECTED_RUNS = ["M1", "M1", "M1", "M1", "M1", "M2", "M2", "M2", "M2", "M3"]
EXPECTED_LABELS = [0, 0, 1, 1, 1, 1, 0, 0, 0, 0]


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 10])
def test_segment_edge_cases_at_any_bucket_count(spark, buckets):
    rows = EDGE[:]
    random.Random(buckets).shuffle(rows)
    seg = H.segment_runs(history_rows(spark, rows), num_buckets=buckets).orderBy("row_num").collect()
    assert [r["row_num"] for r in seg] == list(range(1, 11))
    assert [r["increase_flag"] for r in seg] == EXPECTED_FLAGS
    assert [r["machine_id"] for r in seg] == EXPECTED_RUNS
    assert seg[0]["prev_rul"] is None
    assert seg[7]["prev_rul"] is None


def test_prepared_labels_before_rounding(spark):
    prep = H.prepare_training_table(history_rows(spark, EDGE), num_buckets=3).orderBy(
        F.col(S.ROW_INDEX).cast("int")
    ).collect()
    assert [int(r[S.FAILURE_LABEL]) for r in prep] == EXPECTED_LABELS
    assert prep[2][S.HOURS] == 24.0
    assert prep[6][S.HOURS] is None
    assert [r[S.MACHINE_ID] for r in prep] == EXPECTED_RUNS


def test_tied_timestamps_use_row_index_and_rows_frame(spark):
    rows = [(0, "2025-03-01 00:00:00", "10"), (1, "2025-03-01 00:01:00", "9"), (2, "2025-03-01 00:01:00", "50")]
    seg = H.segment_runs(history_rows(spark, rows), num_buckets=2).orderBy("row_num").collect()
    assert [r["machine_id"] for r in seg] == ["M1", "M1", "M2"]


def test_copies_of_a_line_stay_in_one_run(spark):
    rows = [(0, "2025-03-01 00:00:00", "10"), (1, "2025-03-01 00:01:00", "50"), (1, "2025-03-01 00:01:00", "50")]
    seg = H.segment_runs(history_rows(spark, rows), num_buckets=3).orderBy("row_num").collect()
    assert [r["row_num"] for r in seg] == [1, 2, 3]
    assert [r["increase_flag"] for r in seg] == [0, 1, 0]
    assert [r["machine_id"] for r in seg] == ["M1", "M2", "M2"]


def test_null_timestamps_sort_first(spark):
    rows = [(5, "2025-03-01 00:00:00", "10"), (9, None, "30")]
    seg = H.segment_runs(history_rows(spark, rows), num_buckets=2).orderBy("row_num").collect()
    assert [r[S.ROW_INDEX] for r in seg] == ["9", "5"]


def test_count_resets_lists_files_without_resets(spark):
    a = history_rows(spark, EDGE, source="/made/up/a.csv")
    b = history_rows(spark, EDGE[:3], source="/made/up/b.csv")
    got = {r["source"]: r["flag_count"] for r in H.count_resets(a.unionByName(b), num_buckets=4).collect()}
    assert got == {"/made/up/a.csv": 2, "/made/up/b.csv": 0}


def test_bucketed_scan_equals_plain_window_on_random_series(spark):
    # Made-up random series with dirty RUL text and missing timestamps.
    rng = random.Random(7)
    rows = []
    for i in range(300):
        ts = None if rng.random() < 0.03 else f"2025-03-01 {rng.randrange(24):02d}:{rng.randrange(60):02d}:00"
        rul = rng.choice([None, "NaN", " 12.5", "Bad Input", str(rng.uniform(0, 200))])
        rows.append((i, ts, rul))
    df = history_rows(spark, rows).unionByName(history_rows(spark, rows[:40], source="/made/up/other.csv"))
    w = Window.partitionBy("source").orderBy(F.col("timestamp").asc_nulls_first(), F.col("_c0").cast("long"))
    brute = (
        df.withColumn("rul", parse_number("rul"))
        .withColumn("row_num", F.row_number().over(w))
        .withColumn("prev_rul", F.lag("rul").over(w))
        .withColumn("increase_flag", H.reset_flag(F.col("rul"), F.col("prev_rul")))
        .withColumn("machine_group", 1 + F.sum("increase_flag").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .select("source", "_c0", "row_num", "rul", "prev_rul", "increase_flag", "machine_group")
    )
    for buckets in (1, 4, 9):
        seg = H.segment_runs(df, num_buckets=buckets).select(*brute.columns)
        assert seg.exceptAll(brute).isEmpty() and brute.exceptAll(seg).isEmpty()


def test_number_rows_equals_plain_window(spark):
    rows = [(i, f"2025-03-01 00:{(i * 7) % 60:02d}:00", "1") for i in range(50)]
    df = history_rows(spark, rows)
    got = H.number_rows(df, num_buckets=6).orderBy("row_num").select("_c0").collect()
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [r["_c0"] for r in got] == [str(r[0]) for r in want]


def test_clean_numeric_handles_dirty_cells(spark):
    rows = [(0, "2025-03-01 00:00:00", " 1.23456"), (1, "2025-03-01 00:01:00", "NaN"), (2, "x", "Bad Input"), (3, "y", None)]
    out = H.clean_numeric(history_rows(spark, rows), [S.RUL]).orderBy(F.col("_c0").cast("int")).collect()
    vals = [r[S.RUL] for r in out]
    assert vals[0] == 1.235
    assert vals[1] != vals[1]
    assert vals[2] is None and vals[3] is None


def test_renumber_sensors_renames_every_given_column(spark):
    out = H.renumber_sensors(history_rows(spark, EDGE[:1]), S.SENSORS)
    names = [c for c in out.columns if c.startswith("sensor_")]
    assert names == [f"sensor_{i}" for i in range(1, 51)]


@pytest.mark.parametrize(
    "name",
    [
        "number_rows", "previous_rul", "flag_resets", "segment_runs", "run_boundaries", "count_resets",
        "run_profile", "label_failure", "clean_numeric", "training_view", "drop_incomplete",
        "skew_profile", "target_correlations", "profile_prepared_history", "rul_curve", "preview",
        "prepare_training_table", "validate_history", "sensor_quality_report", "feature_columns",
    ],
)
def test_history_jobs_match_check_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    sql = getattr(SQL, f"{name.upper()}_SQL")
    assert_same(getattr(plans, name)(spark, folder), folder, sql)


def test_preview_shows_first_rows_in_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = plans.preview(spark, folder).orderBy("rank").collect()
    seg = plans.segment_runs(spark, folder).orderBy("source", "row_num").limit(5).collect()
    assert [r["_c0"] for r in got] == [r["_c0"] for r in seg]
    assert [r["machine_id"] for r in got] == [r["machine_id"] for r in seg]


def test_csv_export_reads_back_the_prepared_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert_same(plans.export_prepared_csv(spark, folder), folder, SQL.PREPARE_TRAINING_TABLE_SQL)


def test_with_previous_equals_lag(spark):
    # Made-up keyed series with missing values.
    from fleet_health.operators.ordered import with_previous

    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "c"]), i, rng.choice([None, float(i)])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    for buckets in (1, 4, 11):
        got = with_previous(df, "v", [F.col("t").asc()], ["k"], num_buckets=buckets)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
