"""Caps, splits and per-sensor profiles, checked against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F
from fleet_health.operators import sampling as SP


def md5_hash(key: str, seed: int = 74) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def keyed(spark, n, copies=()):
    # Made-up line keys of one file, with some repeated lines.
    rows = [("/made/up/f.csv", str(i)) for i in range(n)] + [("/made/up/f.csv", str(i)) for i in copies]
    return spark.createDataFrame(rows, "source string, _c0 string")


def test_cap_rows_equals_brute_force(spark):
    df = keyed(spark, 500, copies=[3, 3, 17])
    keys = sorted({f"/made/up/f.csv#{i}" for i in range(500)}, key=lambda k: (md5_hash(k), k))
    for n in (1, 37, 250, 499, 500, 600):
        kept = SP.cap_rows(df, n, prefix_bits=4).collect()
        want = set(keys[:n])
        got = {f"{r['source']}#{r['_c0']}" for r in kept}
        assert got == want
        extra = sum(1 for c in (3, 3, 17) if f"/made/up/f.csv#{c}" in want)
        assert len(kept) == len(want) + extra


def test_split_is_reproducible_and_complete(spark):
    df = keyed(spark, 400)
    a = SP.split_rows(df).collect()
    b = SP.split_rows(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for r in a:
        expected = "train" if md5_hash(f"{r['source']}#{r['_c0']}") % 100 < 80 else "test"
        assert r["split"] == expected
    train, test = SP.split_pair(SP.split_rows(df))
    assert train.count() + test.count() == 400
    assert train.join(test, ["source", "_c0"]).count() == 0


def test_split_jobs_match_check_sql(spark, data_root):
    from compare import assert_same
    from fleet_health.plans import history_sql as SQL
    from fleet_health.plans import training

    folder = f"{data_root}/sf0.01"
    assert_same(training.split_by_run(spark, folder), folder, SQL.SPLIT_BY_RUN_SQL)
    assert_same(training.split_rows(spark, folder), folder, SQL.SPLIT_ROWS_SQL)
    assert_same(training.cap_rows(spark, folder), folder, SQL.CAP_ROWS_SQL)


def test_vectors_match_check_sql(spark, data_root):
    from compare import assert_same
    from fleet_health.plans import history_sql as SQL
    from fleet_health.plans import training

    folder = f"{data_root}/sf0.01"
    assert_same(training.assemble_features(spark, folder), folder, SQL.ASSEMBLE_FEATURES_SQL)
    assert_same(training.scale_features(spark, folder), folder, SQL.SCALE_FEATURES_SQL)
    assert_same(training.row_counts(spark, folder), folder, SQL.ROW_COUNTS_SQL)


def test_repeat_rows_in_chunks(spark):
    from fleet_health.operators.ordered import repeat_rows

    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 1), ("d", -2)], "k string, n int")
    got = repeat_rows(df, F.col("n"), chunk=3).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in got} == {"a": 7, "c": 1}
