"""Property tests: the bucketed scan equals the plain window for any input and bucket count."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleet_health.functions.columns import parse_number
from fleet_health.operators import history as H
from fleet_health.operators import sampling as SP
from helpers import history_rows

# Made-up RUL cells: numbers, padded numbers, NaN, status words and blanks.
rul_cells = st.one_of(
    st.none(),
    st.sampled_from(["NaN", "Bad Input", " 12.5", "", "24", "25.5"]),
    st.floats(min_value=0, max_value=300, allow_nan=False).map(lambda x: f"{x:.3f}"),
)
times = st.one_of(st.none(), st.integers(min_value=0, max_value=50).map(lambda m: f"2025-03-01 00:{m:02d}:00"))
series = st.lists(st.tuples(times, rul_cells), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series, extra=series, buckets=st.integers(min_value=1, max_value=9))
def test_segmentation_equals_plain_window(spark, rows, extra, buckets):
    df = history_rows(spark, [(i, t, r) for i, (t, r) in enumerate(rows)], source="/made/up/a.csv").unionByName(
        history_rows(spark, [(i, t, r) for i, (t, r) in enumerate(extra)], source="/made/up/b.csv")
    )
    w = Window.partitionBy("source").orderBy(F.col("timestamp").asc_nulls_first(), F.col("_c0").cast("long"))
    brute = (
        df.withColumn("rul", parse_number("rul"))
        .withColumn("row_num", F.row_number().over(w))
        .withColumn("prev_rul", F.lag("rul").over(w))
        .withColumn("increase_flag", H.reset_flag(F.col("rul"), F.col("prev_rul")))
        .withColumn("machine_group", 1 + F.sum("increase_flag").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .select("source", "_c0", "row_num", "rul", "prev_rul", "increase_flag", "machine_group")
    )
    got = H.segment_runs(df, num_buckets=buckets).select(*brute.columns)
    assert got.exceptAll(brute).isEmpty() and brute.exceptAll(got).isEmpty()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=1, max_value=300), parts=st.integers(min_value=1, max_value=7))
def test_split_is_disjoint_complete_and_partition_free(spark, n, parts):
    df = spark.createDataFrame([("/made/up/f.csv", str(i)) for i in range(n)], "source string, _c0 string")
    a = SP.split_rows(df)
    b = SP.split_rows(df.repartition(parts))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    train, test = SP.split_pair(a)
    assert train.count() + test.count() == n
    assert train.join(test, ["source", "_c0"]).isEmpty()
