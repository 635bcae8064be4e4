"""Numbering of ordered series, cut into slices by their own order.

A window over a whole series puts all of it into one task.  Here each series is
cut into slices: days, hours, minutes or seconds, as coarse as keeps every slice
small.  A row's slice follows from its own time, so rows are shuffled once, by
(series, slice), and nothing needs to be stored.  Each slice is numbered by
itself; one row for each slice then carries the counts and the last value over
to the next slice.  Where every series is small, a slice is the whole series and
that second step falls away.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.functions.columns import utc_floor

SLICE = "_slice"
#: Most rows that a slice holds where a finer one is left.
MOST_ROWS = 1_000_000


def text_slices(timestamp: str) -> list[Column]:
    """Slices of ``yyyy-MM-dd HH:mm:ss`` text, from the whole series down to seconds; other text has a place too.

    The start of a text sorts as the text does, with null like an empty one.
    """
    text = F.coalesce(F.col(timestamp), F.lit(""))
    return [F.lit(""), *[F.substring(text, 1, n) for n in (7, 10, 13, 16, 19)]]


def time_slices(timestamp: str) -> list[Column]:
    """Slices of a time column, from the whole series down to seconds."""
    return [F.lit(0), *[utc_floor(timestamp, seconds) for seconds in (30 * 86_400, 86_400, 3_600, 60, 1)]]


def choose_slices(df: DataFrame, keys: Sequence[str], slices: Sequence[Column], most_rows: int = MOST_ROWS) -> int:
    """Position of the first of the slices, coarsest first, none of which holds more than ``most_rows`` rows.

    Only the columns of keys and slices are read.
    """
    for position, slice_ in enumerate(slices[:-1]):
        counts = df.groupBy(*keys, slice_.alias(SLICE)).count()
        if (counts.agg(F.max("count")).first()[0] or 0) <= most_rows:
            return position
    return len(slices) - 1


def number_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    slices: Sequence[Column],
    value: Column,
    changes: Callable[[Column, Column], Column],
    num_slices: int | None = None,
) -> DataFrame:
    """Number the rows of every series and the stretches into which changes of ``value`` part it.

    Adds ``_row`` (from 1 in ``order``), ``_previous`` (the value of the row
    before; null at the start), ``_change`` (1 where ``changes(previous,
    value)`` is true, else 0; 0 at the start) and ``_stretch`` (1 and the
    changes so far, the row's own included).  ``slices`` are ever finer parts
    of the series, each rising with ``order``.  ``num_slices`` demands that no
    slice holds more than that part of all rows, where the slices are fine
    enough.  Columns named in ``keys`` must not be null.
    """
    most = MOST_ROWS if num_slices is None else -(-df.count() // num_slices)
    chosen = choose_slices(df, keys, slices, most)
    window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def changed(before: Column, now: Column) -> Column:
        return F.when(before.isNotNull() & changes(before["v"], now), 1).otherwise(0)

    local = (
        df.withColumn(SLICE, slices[chosen])
        .withColumn("_value", value)
        .withColumn("_row", F.row_number().over(window).cast("long"))
        .withColumn("_before", F.lag(F.struct(F.col("_value").alias("v"))).over(window))
        .withColumn("_change", changed(F.col("_before"), F.col("_value")))
        .withColumn("_stretch", 1 + F.sum("_change").over(so_far))
    )
    if chosen:
        by_slice = Window.partitionBy(*keys).orderBy(SLICE)
        earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
        edges = local.groupBy(*keys, SLICE).agg(
            F.max("_row").alias("_rows"),
            F.sum("_change").alias("_changes"),
            F.min_by(F.struct(F.col("_value").alias("v")), "_row").alias("_first"),
            F.max_by(F.struct(F.col("_value").alias("v")), "_row").alias("_last"),
        )
        edges = edges.withColumn("_carried", F.lag("_last").over(by_slice))
        edges = edges.withColumn("_edge", changed(F.col("_carried"), F.col("_first.v")))
        edges = edges.select(
            *keys, SLICE, "_carried", "_edge",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum(F.col("_changes") + F.col("_edge")).over(earlier), F.lit(0)).alias("_changes_before"),
        )
        at_edge = F.col("_row") == 1
        local = local.join(edges, [*keys, SLICE]).withColumns({
            "_before": F.when(at_edge, F.col("_carried")).otherwise(F.col("_before")),
            "_change": F.when(at_edge, F.col("_edge")).otherwise(F.col("_change")),
            "_stretch": F.col("_stretch") + F.col("_changes_before") + F.col("_edge"),
            "_row": F.col("_row") + F.col("_rows_before"),
        })
        local = local.drop("_carried", "_edge", "_rows_before", "_changes_before")
    return local.withColumn("_previous", F.col("_before.v")).drop(SLICE, "_value", "_before")
