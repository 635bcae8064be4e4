"""Message values are read strictly: one JSON object, with text and numbers told apart."""

from __future__ import annotations

import math

import pytest
from fleet_health.operators import fleet as FL
from helpers import envelopes

# The payloads in this file are made up for the tests.
GOOD = '{"MID":"m1","seq_id":1,"timestamp":"t","rul_pred":5.5}'
NOT_OBJECTS = [
    "", "  ", "null", "12", '"text"', f"[{GOOD}]", f"{GOOD} junk", f"{GOOD}]", f"{GOOD}] junk", f"{GOOD},{GOOD}", f"{GOOD}{GOOD}",
    GOOD.replace('"', "'"), GOOD[:-1], GOOD + ",", "{MID:1}",
]


@pytest.mark.parametrize(
    "sent, rul",
    [
        ("0", 0.0), ("-1.5e2", -150.0), ('"120.5"', 120.5), ('" 7 "', 7.0), ("NaN", math.nan),
        ('"NaN"', None), ('"Infinity"', None), ('"abc"', None), ('"12d"', None), ("null", None), ("true", None), ("[1]", None),
    ],
)
def test_rul_of_a_prediction(spark, sent, rul):
    got = FL.decode_predictions(envelopes(spark, [f'{{"MID":"m","rul_pred":{sent}}}'])).first()["rul_pred"]
    assert (got is None) == (rul is None)
    assert rul is None or got == rul or (math.isnan(got) and math.isnan(rul))
