"""Sensor history: series order, run segmentation, cleaning and labelling.

A history file is one long series of readings with no machine key.  A new
machine run starts wherever the remaining useful life (``rul``) jumps up by
more than an hour from the previous reading.  Runs are numbered per file
(``source``) as ``M1``, ``M2``, ...; a run is identified by
(source, machine_id).

Series order is the timestamp text (nulls first), then the file's row index
``_c0`` read as an integer.  Identical copies of a line sort next to each
other and cannot start a run, because they repeat the RUL before them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.functions.columns import (
    machine_name,
    parse_number,
    round_half_up,
)
from fleet_health.operators.slices import number_series, text_slices

INDEX_NUMBER = "_c0_number"


def with_series_key(df: DataFrame) -> DataFrame:
    """Add the integer row index used as the tie-breaker of the series order."""
    return df.withColumn(INDEX_NUMBER, F.col(S.ROW_INDEX).try_cast("long"))


def series_order() -> list[Column]:
    """Timestamp text ascending with nulls first, then the integer row index."""
    return [F.col(S.TIMESTAMP).asc_nulls_first(), F.col(INDEX_NUMBER).asc_nulls_first()]


def reset_flag(rul: Column, prev_rul: Column, min_jump: float = 1.0) -> Column:
    """1 when ``rul - prev_rul`` exceeds ``min_jump``; 0 when either is null or NaN."""
    d = rul - prev_rul
    return F.when(d.isNotNull() & ~F.isnan(d) & (d > min_jump), 1).otherwise(0).cast("int")


def _numbered(df: DataFrame, rul: Column, min_jump: float, num_buckets: int | None) -> DataFrame:
    """Every file's rows numbered in series order and parted where ``rul`` jumps up."""
    keyed = with_series_key(df)

    def resets(before: Column, now: Column) -> Column:
        return reset_flag(now, before, min_jump) == 1

    out = number_series(keyed, [S.SOURCE], series_order(), text_slices(S.TIMESTAMP), rul, resets, num_buckets)
    return out.drop(INDEX_NUMBER)


def number_rows(df: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Add ``row_num``: the 1-based position of each row in its file's series."""
    out = _numbered(df, F.lit(None).cast("double"), 1.0, num_buckets)
    return out.withColumn("row_num", F.col("_row")).drop("_row", "_previous", "_change", "_stretch")


def segment_runs(
    df: DataFrame,
    rul: Column | None = None,
    min_jump: float = 1.0,
    num_buckets: int | None = None,
) -> DataFrame:
    """Number each file's rows and split the file into machine runs.

    Adds ``row_num``, ``rul`` (as a number, unless ``rul`` is given),
    ``prev_rul``, ``increase_flag``, ``machine_group`` and ``machine_id``;
    ``rul`` is replaced by its number (``rul`` itself, or the given column).
    The reset rule compares each row with the row just before it: a null or
    NaN on either side hides the jump, and a rise of exactly ``min_jump`` is
    not a reset.  ``num_buckets`` forces that many parts at least.
    """
    df = df.withColumn(S.RUL, parse_number(S.RUL) if rul is None else rul)
    out = _numbered(df, F.col(S.RUL), min_jump, num_buckets)
    return out.select(
        *[c for c in df.columns if c != S.RUL],
        F.col("_row").alias("row_num"),
        S.RUL,
        F.col("_previous").alias("prev_rul"),
        F.col("_change").cast("int").alias("increase_flag"),
        F.col("_stretch").cast("long").alias("machine_group"),
        machine_name(F.col("_stretch")).alias(S.MACHINE_ID),
    )


def count_resets(df: DataFrame, min_jump: float = 1.0, num_buckets: int | None = None) -> DataFrame:
    """Number of run resets per file, as ``flag_count``; files without resets give 0."""
    runs = _numbered(df.select(S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.RUL), parse_number(S.RUL), min_jump, num_buckets)
    return runs.groupBy(S.SOURCE).agg(F.sum("_change").cast("long").alias("flag_count"))


def run_boundaries(segmented: DataFrame) -> DataFrame:
    """Rows where a new run starts, with the RUL jump that triggered it."""
    return segmented.where(F.col("increase_flag") == 1).select(
        S.SOURCE, "row_num", S.RUL, "prev_rul", "machine_group", S.MACHINE_ID
    )


def label_failure(rul: Column, horizon_hours: float = 24.0) -> Column:
    """1 when fewer than ``horizon_hours`` remain; 0 otherwise, null and NaN included."""
    return F.when(rul.isNotNull() & ~F.isnan(rul) & (rul < horizon_hours), 1).otherwise(0).cast("int")


def clean_numeric(
    df: DataFrame, cols: Sequence[str] | None = None, scale: int = 3
) -> DataFrame:
    """Turn text cells into numbers rounded half-up to ``scale`` places, in one projection."""
    names = list(cols) if cols is not None else [*S.SENSORS, S.RUL]
    return df.withColumns({c: round_half_up(parse_number(c), scale) for c in names})


def prepare_rows(
    history: DataFrame,
    sensors: Sequence[str] | None = None,
    horizon_hours: float = 24.0,
    scale: int = 3,
) -> DataFrame:
    """Prepared rows without run ids: cleaned sensors, rounded hours and the failure label.

    The label is taken from the unrounded RUL, so 23.9996 is labelled 1.0 and
    stored as 24.0.  Jobs that do not need ``machine_id`` start here and skip
    the segmentation entirely.
    """
    names = list(S.SENSORS if sensors is None else sensors)
    rul = parse_number(S.RUL)
    return history.select(
        S.SOURCE,
        S.ROW_INDEX,
        S.TIMESTAMP,
        *[round_half_up(parse_number(s), scale).alias(s) for s in names],
        round_half_up(rul, scale).alias(S.HOURS),
        label_failure(rul, horizon_hours).cast("double").alias(S.FAILURE_LABEL),
    )


def prepare_training_table(
    history: DataFrame,
    sensors: Sequence[str] | None = None,
    horizon_hours: float = 24.0,
    min_jump: float = 1.0,
    scale: int = 3,
    num_buckets: int | None = None,
) -> DataFrame:
    """The prepared table: cleaned sensors, hours, run id and failure label per history row.

    Columns: source, _c0, timestamp, the sensors, hours_remaining_healthy,
    machine_id, machine_failure_in_24hrs.  The cleaned values are computed
    before the segmentation shuffles, so the exchanges carry doubles, not
    text.
    """
    names = list(S.SENSORS if sensors is None else sensors)
    rul = parse_number(S.RUL)
    staged = history.select(
        S.SOURCE,
        S.ROW_INDEX,
        S.TIMESTAMP,
        *[round_half_up(parse_number(s), scale).alias(s) for s in names],
        rul.alias(S.RUL),
    )
    seg = segment_runs(staged, rul=F.col(S.RUL), min_jump=min_jump, num_buckets=num_buckets)
    return seg.select(
        S.SOURCE,
        S.ROW_INDEX,
        S.TIMESTAMP,
        *names,
        round_half_up(F.col(S.RUL), scale).alias(S.HOURS),
        S.MACHINE_ID,
        label_failure(F.col(S.RUL), horizon_hours).cast("double").alias(S.FAILURE_LABEL),
    )


def feature_columns(df: DataFrame, exclude: Sequence[str] | None = None) -> list[str]:
    """Model features: every column except keys, timestamps and labels, in table order."""
    skip = set(
        exclude
        if exclude is not None
        else [S.SOURCE, S.ROW_INDEX, S.TIMESTAMP, S.MACHINE_ID, S.HOURS, S.FAILURE_LABEL]
    )
    return [c for c in df.columns if c not in skip]


def merge_headers(deliveries: Sequence[DataFrame]) -> DataFrame:
    """History rows of deliveries whose headers differ, with columns matched by name.

    A column that a delivery lacks is null in its rows.  The keys come first
    and ``rul`` last; between them stand the sensors, whatever their names, in
    the order in which the deliveries bring them.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), deliveries)
    keys = [S.SOURCE, S.ROW_INDEX, S.TIMESTAMP]
    return merged.select(*keys, *feature_columns(merged, [*keys, S.RUL]), S.RUL)


def training_view(
    prepared: DataFrame,
    features: Sequence[str] | None = None,
    labels: Sequence[str] = (S.HOURS, S.FAILURE_LABEL),
) -> DataFrame:
    """Model inputs and labels only: keys, index, timestamp and run id dropped."""
    feats = list(features) if features is not None else feature_columns(prepared)
    return prepared.select(*feats, *[F.col(lbl).cast("double").alias(lbl) for lbl in labels])


def complete_condition(cols: Sequence[str]) -> Column:
    """True when every column is neither null nor NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose given columns are all present and not NaN (copies kept).

    ``na.drop`` plans one compact check that counts non-null, non-NaN
    values, instead of a long chain of per-column conditions that the
    optimizer would copy below the cleaning projection.
    """
    return df.na.drop(how="any", subset=list(cols))


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null or NaN values of the given columns with ``value``."""
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(value)).otherwise(F.col(c)) for c in cols}
    )


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by name (for example ``rul`` to ``hours_remaining_healthy``)."""
    return df.withColumnsRenamed(mapping)


def renumber_sensors(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Rename the given columns by position (``sensor_{i+1}`` by default), values unchanged."""
    given = list(cols)
    new = list(names) if names is not None else [f"sensor_{i + 1}" for i in range(len(given))]
    mapping = dict(zip(given, new))
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def rul_curve(segmented: DataFrame) -> DataFrame:
    """Hours left per position of every run, rounded to 2 places with ties to even."""
    return segmented.select(
        S.SOURCE,
        F.col("row_num").alias("position"),
        S.MACHINE_ID,
        F.bround(F.col(S.RUL), 2).alias("hours"),
    )


def run_profile(segmented: DataFrame, horizon_hours: float = 24.0) -> DataFrame:
    """Per run: rows, time range, RUL range and rows failing within the horizon.

    Aggregated per (source, machine_id) with map-side partial aggregation, so
    a very long run does not land whole in one task.
    """
    r = F.col(S.RUL)
    finite = F.when(~F.isnan(r), r)
    return segmented.groupBy(S.SOURCE, S.MACHINE_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(S.TIMESTAMP).alias("first_timestamp"),
        F.max(S.TIMESTAMP).alias("last_timestamp"),
        F.max(finite).alias("max_rul"),
        F.min(finite).alias("min_rul"),
        F.count_if(r.isNotNull() & ~F.isnan(r) & (r < horizon_hours)).alias("failure_rows"),
    )


def preview(prepared_head: DataFrame, n: int = 5) -> DataFrame:
    """Rank the first ``n`` rows of a table in source and series order."""
    keyed = with_series_key(prepared_head)
    order = [F.col(S.SOURCE).asc_nulls_first(), *series_order()]
    top = keyed.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).drop(INDEX_NUMBER)


def history_head(history: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in source and series order (a bounded top-n)."""
    keyed = with_series_key(history)
    order = [F.col(S.SOURCE).asc_nulls_first(), *series_order()]
    return keyed.orderBy(*order).limit(n).drop(INDEX_NUMBER)
