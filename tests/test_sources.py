"""Sources and sinks: CSV export, staged history, versioned tables, message sinks."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fleet_health.sources import messages as MSG
from fleet_health.sources import tables as T
from helpers import history_rows


def test_export_refuses_an_existing_target(spark):
    df = history_rows(spark, [(0, "2025-03-01 00:00:00", " 1.5"), (1, None, None)])
    path = f"{tempfile.mkdtemp(prefix='fleet-export-')}/out"
    T.export_csv(df, path, single_file=True)
    back = T.read_csv_export(spark, path, df)
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    with pytest.raises(FileExistsError):
        T.export_csv(df, path)


def test_csv_history_gets_source_and_text_columns(spark):
    folder = tempfile.mkdtemp(prefix="fleet-csv-")
    # Made-up history file with an unnamed index column, as a spreadsheet export writes it.
    with open(f"{folder}/unit_a.csv", "w") as fh:
        fh.write(",timestamp,sensor_00,rul\n0,2025-03-01 00:00:00, 1.50,10\n1,2025-03-01 00:01:00,NaN,\n")
    df = T.read_history_csv(spark, folder)
    assert df.columns == ["source", "_c0", "timestamp", "sensor_00", "rul"]
    rows = df.orderBy("_c0").collect()
    assert rows[0]["sensor_00"] == " 1.50" and rows[1]["rul"] is None
    assert rows[0]["source"].endswith("unit_a.csv")
    staged = f"{folder}/staged"
    T.stage_parquet(df, staged)
    T.stage_parquet(df, staged)
    assert T.read_history(spark, staged).count() == 2


def test_file_topic_sink_appends_messages(spark):
    sink = f"{tempfile.mkdtemp(prefix='fleet-topic-')}/topic"
    df = spark.createDataFrame([("k1", '{"MID": "1"}'), ("k2", '{"MID": "2"}')], "key string, value string")
    MSG.write_messages(df, sink)
    MSG.write_messages(df, sink)
    back = spark.read.parquet(sink)
    assert back.count() == 4
    assert {r["v"] for r in back.select(F.col("value").cast("string").alias("v")).collect()} == {'{"MID": "1"}', '{"MID": "2"}'}


def test_csv_history_with_explicit_schema(spark):
    from pyspark.sql import types as PT

    folder = tempfile.mkdtemp(prefix="fleet-csv-")
    # Made-up history file for the test.
    with open(f"{folder}/unit_b.csv", "w") as fh:
        fh.write(",timestamp,rul\n0,2025-03-01 00:00:00,10\n")
    schema = PT.StructType([PT.StructField(n, PT.StringType()) for n in ["_c0", "timestamp", "rul"]])
    df = T.read_history_csv(spark, folder, schema=schema)
    assert df.columns == ["source", "_c0", "timestamp", "rul"]
    assert df.first()["rul"] == "10"


def test_rename_columns(spark):
    from fleet_health.operators.history import rename_columns

    df = spark.createDataFrame([(1.0,)], "rul double")
    assert rename_columns(df, {"rul": "hours_remaining_healthy"}).columns == ["hours_remaining_healthy"]


def test_csv_export_keeps_all_text(spark, tmp_path):
    # Made-up cells that plain CSV tends to lose.
    texts = ["", " ", None, "two\nlines", 'a "quoted" word', "back\\slash", '\\"', "a,b", "NaN", "null"]
    df = spark.createDataFrame([(i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)], "i int, text string, number double")
    T.export_csv(df, f"{tmp_path}/export")
    back = T.read_csv_export(spark, f"{tmp_path}/export", df)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
