"""Number cells that only look like numbers, and the cap on training rows."""

from __future__ import annotations

import math

from fleet_health.functions.columns import parse_number
from fleet_health.plans import training


def test_only_decimal_notation_is_a_number(spark):
    cells = {" 12.5 ": 12.5, "-1e3": -1000.0, ".5": 0.5, "7.": 7.0}
    others = ["12d", "1.5f", "0x1p3", "Infinity", "\t12", "12\n", "", " ", "Bad Input", None]
    df = spark.createDataFrame([(c,) for c in [*cells, *others, "NaN"]], "cell string")
    *got, nan = [r[0] for r in df.select(parse_number("cell")).collect()]
    assert got == [*cells.values()] + [None] * len(others)
    assert math.isnan(nan)


def test_training_cap_is_a_parameter(spark, data_root):
    folder = f"{data_root}/sf0.001"
    every = training.complete_rows(spark, folder).count()
    assert training.capped_rows(spark, folder, max_rows=None).count() == every
    assert 0 < training.capped_rows(spark, folder, max_rows=20).count() <= 20 < every
