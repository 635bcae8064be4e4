"""Secret scan and pseudonyms on texts that make careless patterns slow, deep or ambiguous."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from fleet_health.llm import pseudonyms, secrets

# The addresses and credentials in these tests are made up.
HARD = {
    "word": "a" * 1_000_000 + " 1",
    "word and digit": "a" * 1_000_000 + "1",
    "digits": "1" * 1_000_000,
    "groups": "1234 " * 100_000,
    "labels": "x@" + "a." * 500_000,
    "dashes": "x@" + "-" * 500_000,
    "names": "a.b" * 300_000 + "@",
    "dots": "." * 500_000 + "@b.org",
}


@pytest.mark.parametrize("name", HARD)
def test_secret_scan_takes_linear_time(name):
    meter, began = secrets.NoveltyMeter(), time.process_time()
    secrets.find_secrets("key = " + HARD[name], meter)
    assert time.process_time() - began < 5


def test_pseudonyms_of_hard_texts(spark):
    texts = [f"{text} ann.lee@mail.example.org" for text in HARD.values()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    began = time.monotonic()
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(df, "made-up key").collect()}
    assert time.monotonic() - began < 120
    for i, text in enumerate(texts):
        assert len(got[i]) == len(text) and got[i].endswith("@mail.example.org") and not got[i].endswith("ann.lee@mail.example.org")


def test_different_dates_stay_different_in_each_notation(spark):
    days = [dt.date(1996, 1, 1) + dt.timedelta(days=i) for i in range(3000)]
    forms = ["%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%m.%d.%Y", "%Y-%m-%d"]
    texts = sorted({day.strftime(form) for day in days for form in forms})
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("before", F.col("text"))
    got = pseudonyms.pseudonymise(df, "made-up key").collect()
    assert len({r.text for r in got}) == len(texts)
    for r in got:
        assert [c for c in r.text if not c.isdigit()] == [c for c in r.before if not c.isdigit()]
        first, second, last = (int(x) for x in r.text.replace(".", "/").replace("-", "/").split("/"))
        year, month, day = (first, second, last) if "-" in r.text else (last, first, second) if second > 12 else (last, second, first)
        dt.date(year, month, day)
        if "-" not in r.text:
            assert (second > 12) == (int(r.before[3:5]) > 12)


def test_pseudonyms_keep_all_other_columns(spark):
    df = spark.createDataFrame([(1, "a", "b@c.org", "c", 9, 2.5)], "found long, new string, text string, row string, n_replaced long, `_found` double")
    row = pseudonyms.pseudonymise(df, "made-up key").first()
    assert (row["found"], row["new"], row["row"], row["n_replaced"], row["_found"]) == (1, "a", "c", 1, 2.5)
