"""Jobs over the sensor history: ingest, validate, segment, clean, label and profile.

Each job takes a session and the folder holding the fleet's tables and
returns its result as a DataFrame.  Jobs that publish tables write them
under a fresh folder in the cluster's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.functions.columns import is_valid_timestamp_text, parse_number
from fleet_health.operators import history as H
from fleet_health.operators import profile as P
from fleet_health.operators.ordered import repeat_rows
from fleet_health.sources import tables as T
from fleet_health.sources.storage import new_output_dir

HISTORY = "sensor_history"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged history table: one row per history line, every cell as text."""
    return T.load_table(spark, data_dir, HISTORY)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training table (with run ids) for the history in ``data_dir``."""
    return H.prepare_training_table(history(spark, data_dir))


def prepared_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows without run ids, for jobs that do not need ``machine_id``."""
    return H.prepare_rows(history(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str, with_runs: bool = False) -> DataFrame:
    """Prepared rows whose 50 sensors and both labels are present and not NaN."""
    base = prepared(spark, data_dir) if with_runs else prepared_numbers(spark, data_dir)
    return H.drop_incomplete(base, [*S.SENSORS, S.HOURS, S.FAILURE_LABEL])


def ingest_history(spark: SparkSession, csv_path: str | list[str], staged_path: str) -> DataFrame:
    """Read history CSV files as text, stage them as Parquet (replacing) and read the copy back."""
    raw = T.read_history_csv(spark, csv_path)
    T.stage_parquet(raw, staged_path)
    return T.read_history(spark, staged_path)


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable history rows with a reason; publish the clean, de-duplicated rest.

    Reasons: ``timestamp`` (missing or not a real yyyy-MM-dd HH:mm:ss),
    ``rul`` (missing or not a finite decimal number) and ``repeat`` (every
    copy of a line beyond the first).  Copies are found with one grouped
    count over all columns.
    """
    raw = history(spark, data_dir)
    cols = raw.columns
    rul_text = F.trim(F.col(S.RUL))
    rul_value = parse_number(S.RUL)
    bad_ts = ~F.coalesce(is_valid_timestamp_text(F.col(S.TIMESTAMP)), F.lit(False))
    bad_rul = ~F.coalesce(
        rul_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$") & ~F.isnan(rul_value), F.lit(False)
    )
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    reasons = grouped.select(
        S.SOURCE,
        S.ROW_INDEX,
        "_copies",
        F.filter(
            F.array(
                F.when(bad_ts, F.lit("timestamp")),
                F.when(bad_rul, F.lit("rul")),
            ),
            lambda x: x.isNotNull(),
        ).alias("_reasons"),
    )
    per_copy = repeat_rows(reasons.where(F.size("_reasons") > 0), F.col("_copies")).select(
        S.SOURCE, S.ROW_INDEX, F.explode("_reasons").alias("reason")
    )
    repeats = repeat_rows(reasons.where(F.col("_copies") > 1), F.col("_copies") - 1).select(
        S.SOURCE, S.ROW_INDEX, F.lit("repeat").alias("reason")
    )
    rejected = per_copy.unionByName(repeats)
    out = new_output_dir(spark, "validate_history")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean = grouped.where(~bad_ts & ~bad_rul).select(*cols)
    clean.write.mode("errorifexists").parquet(f"{out}/clean_history")
    return spark.read.parquet(f"{out}/quarantine")


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the prepared table as Parquet and CSV, and the reset count per file.

    Returns the published Parquet copy.
    """
    out = new_output_dir(spark, "prepare_training_table")
    table = prepared(spark, data_dir)
    table.write.mode("errorifexists").parquet(f"{out}/prepared")
    published = spark.read.parquet(f"{out}/prepared")
    T.export_csv(published, f"{out}/prepared_csv")
    # Runs are numbered M1..Mk per file, so k - 1 resets; read from the published copy.
    resets = published.groupBy(S.SOURCE).agg(
        (F.count_distinct(S.MACHINE_ID) - 1).cast("long").alias("flag_count")
    )
    resets.write.mode("errorifexists").parquet(f"{out}/resets")
    return published


def prepare_deliveries(spark: SparkSession, deliveries: list[DataFrame]) -> DataFrame:
    """Prepare deliveries of history files with different headers as one training table.

    Every column besides the keys and ``rul`` is a sensor: a newly fitted one
    becomes a feature, and one that a delivery lacks is null in its rows.
    Publishes the table and, as ``features``, the feature columns found with
    the number of deliveries that have each.  Returns the published table.
    """
    merged = H.merge_headers(deliveries)
    features = H.feature_columns(merged, [S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL])
    out = new_output_dir(spark, "prepare_deliveries")
    found = [(i, name, sum(name in d.columns for d in deliveries)) for i, name in enumerate(features, start=1)]
    spark.createDataFrame(found, "position int, name string, deliveries int").write.parquet(f"{out}/features")
    H.prepare_training_table(merged, features).write.parquet(f"{out}/prepared")
    return spark.read.parquet(f"{out}/prepared")


def export_prepared_csv(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Export the prepared table as CSV with a header into a new folder and read it back."""
    table = prepared(spark, data_dir)
    path = f"{new_output_dir(spark, 'export_prepared_csv')}/prepared_csv"
    T.export_csv(table, path, single_file=single_file)
    return T.read_csv_export(spark, path, table)


def segment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number, RUL, previous RUL, reset flag and run of every history row."""
    seg = H.segment_runs(history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL))
    return seg.select(S.SOURCE, S.ROW_INDEX, "row_num", S.RUL, "prev_rul", "increase_flag", "machine_group", S.MACHINE_ID)


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of every history row within its file."""
    return H.number_rows(history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP))


def previous_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with the RUL of the row just before it in its file."""
    seg = H.segment_runs(history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL))
    return seg.select(S.SOURCE, "row_num", S.RUL, "prev_rul")


def flag_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset flag of every history row: RUL up by more than an hour."""
    seg = H.segment_runs(history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL))
    return seg.select(S.SOURCE, "row_num", "increase_flag")


def run_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that start a new machine run, with the RUL jump."""
    seg = H.segment_runs(history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL))
    return H.run_boundaries(seg)


def count_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run resets per history file."""
    return H.count_resets(history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL))


def rul_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours left by position for every machine run."""
    seg = H.segment_runs(history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL))
    return H.rul_curve(seg)


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, time range, RUL range and failing rows of every machine run."""
    seg = H.segment_runs(history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL))
    return H.run_profile(seg)


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors and RUL as numbers rounded half-up to 3 places."""
    raw = history(spark, data_dir)
    return H.clean_numeric(raw).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, *S.SENSORS, S.RUL)


def label_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-within-24-hours label of every history row."""
    rul = parse_number(S.RUL)
    return history(spark, data_dir).select(
        S.SOURCE, S.ROW_INDEX, rul.alias(S.HOURS), H.label_failure(rul).alias(S.FAILURE_LABEL)
    )


def renumber_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor columns renamed by position to sensor_1 .. sensor_50."""
    raw = history(spark, data_dir).select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, *S.SENSORS, S.RUL)
    return H.renumber_sensors(raw, S.SENSORS)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature columns of the prepared table, by position."""
    names = H.feature_columns(prepared_numbers(spark, data_dir))
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, name string")


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table reduced to the sensors and both labels."""
    return H.training_view(prepared_numbers(spark, data_dir), S.SENSORS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with every feature and label present and not NaN."""
    view = H.training_view(prepared_numbers(spark, data_dir), S.SENSORS)
    return H.drop_incomplete(view, view.columns)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` prepared rows in file and time order.

    The head is a bounded top-n of the raw history; the head rows are the
    first rows of their series, so segmenting just those rows gives their
    exact run ids.
    """
    head = H.history_head(history(spark, data_dir), n)
    table = H.prepare_training_table(head, num_buckets=1)
    ranked = H.preview(table, n)
    return ranked.select("rank", S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.HOURS, S.MACHINE_ID)


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, NaN, non-numeric, padded and clean cell counts per sensor."""
    return P.sensor_quality(history(spark, data_dir))


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness per prepared sensor, flagged above 1."""
    return P.skew_profile(prepared_numbers(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each sensor with remaining healthy hours over complete rows."""
    return P.target_correlations(prepared_numbers(spark, data_dir))


def profile_prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, its flag and the correlation with RUL, per sensor, in one pass."""
    return P.prepared_profile(prepared_numbers(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of every sensor over the whole history."""
    raw = history(spark, data_dir)
    numbers = raw.select(*[parse_number(s).alias(s) for s in S.SENSORS])
    return P.sensor_quantiles(numbers)
