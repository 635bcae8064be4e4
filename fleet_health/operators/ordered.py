"""Ordered scans over keyed series without funnelling a key through one task.

A per-key window (``Window.partitionBy(key).orderBy(...)``) sends every row of
a key to a single task.  One history file or one motor may hold a third of
all rows, so the jobs here use a two-level scan instead:

1. ``assign_buckets`` range-partitions the rows by (key, order) into
   contiguous buckets.  A hot key spans many buckets; a bucket holds a bounded
   share of the rows whatever the key distribution.  The bucket number is the
   range partition the row landed in.
2. Row-level work (row numbers, previous values, running sums) runs in a
   window over (bucket, key): a bounded group per task.  The same window
   also computes each (bucket, key)'s summary (row count, first and last
   values, totals) over its whole frame.
3. The local result is written once as a reliable checkpoint in the shared
   checkpoint folder.  Spark seeds the range sampler per exchange, so two
   plan branches that each re-ran the exchange could disagree about bucket
   edges; both branches below read the one materialised copy instead, and it
   survives the loss of executors.
4. One row per (bucket, key) -- the row with local number 1 -- forms the
   summary table: at most ``buckets + keys`` rows, of which the hot key
   contributes at most ``buckets``.  A window over it by key computes the
   carried-in values (row offset, value before the bucket, running totals),
   which are joined back on (bucket, key); adaptive execution broadcasts
   that small side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.sources.storage import cut_lineage

BUCKET = "_bucket"
MAX_BUCKETS = 65_536


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame, or None when it has none."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    return None if size >= 2**62 else size


def default_buckets(df: DataFrame) -> int:
    """Bucket count for a scan: grows with the input, never below the shuffle partition count.

    One bucket per ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of
    estimated input (64 MB by default), at least
    ``spark.sql.shuffle.partitions`` and at most ``MAX_BUCKETS``; Spark's
    range sampler collects at most a million keys whatever the count.
    """
    conf = df.sparkSession.conf
    try:
        floor = max(1, int(conf.get("spark.sql.shuffle.partitions", "200")))
    except ValueError:
        floor = 200
    advisory = conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    target = _bytes(advisory)
    size = estimated_bytes(df)
    if size is None or target <= 0:
        return floor
    return int(min(MAX_BUCKETS, max(floor, -(-size // target))))


def _bytes(text: str) -> int:
    """Parse a Spark size setting such as ``64MB`` or ``67108864b``."""
    t = text.strip().lower().rstrip("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if t and t[-1] in units:
        return int(float(t[:-1]) * units[t[-1]])
    return int(float(t))


def assign_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    num_buckets: int | None = None,
) -> DataFrame:
    """Range-partition by (keys, order) and tag each row with its bucket number.

    Callers compute their local windows on the result and then materialise
    them with ``cut_lineage`` before using the rows in more than one branch.
    """
    n = num_buckets or default_buckets(df)
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
    return ranged.withColumn(BUCKET, F.spark_partition_id())


def local_window(keys: Sequence[str], order: Sequence[Column]):
    """Window over one key's rows inside one bucket, in series order."""
    return Window.partitionBy(BUCKET, *keys).orderBy(*order)


def carry_window(keys: Sequence[str]):
    """Window over one key's bucket summaries, in bucket order."""
    return Window.partitionBy(*keys).orderBy(BUCKET)


def before(w):
    """Frame of all rows strictly before the current one."""
    return w.rowsBetween(Window.unboundedPreceding, -1)


def whole(w):
    """Frame of every row of the window partition."""
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def upto(w):
    """Frame of all rows up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns of the same name, keeping one copy of each.

    Plain equality keeps the join keys identical to the window's partitioning
    columns, so Spark reuses that partitioning instead of shuffling again.
    Callers make the key columns non-null first.
    """
    return left.join(right, list(cols), how)


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    name: str = "row_num",
    num_buckets: int | None = None,
) -> DataFrame:
    """1-based row number in ``order`` (within ``keys`` when given), computed in parallel.

    Equivalent to ``row_number().over(Window.partitionBy(*keys).orderBy(*order))``
    but without placing a whole key, or the whole table, in one task.
    """
    b = assign_buckets(df, keys, order, num_buckets)
    w = local_window(keys, order)
    local = b.withColumn("_lrn", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(whole(w))
    )
    local = cut_lineage(local)
    summary = local.where(F.col("_lrn") == 1).select(BUCKET, *keys, "_n")
    offsets = summary.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before(carry_window(keys))), F.lit(0))
    ).drop("_n")
    out = join_on(local, offsets, [BUCKET, *keys])
    out = out.withColumn(name, (F.col("_offset") + F.col("_lrn")).cast("long"))
    return out.drop(BUCKET, "_lrn", "_offset", "_n")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a join side for broadcast only after counting that it is small.

    Above ``max_rows`` the side is returned unchanged and Spark plans a
    shuffle join, with adaptive execution splitting any skewed partition.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def with_previous(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    name: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add the previous row's ``value`` within ``keys`` in ``order`` (null for the first row).

    Equivalent to ``lag(value).over(Window.partitionBy(*keys).orderBy(*order))``
    -- and to the self-join of each row with the row numbered one lower --
    without gathering a key in one task: inside a bucket the previous value
    is a local ``lag``; the first row of a bucket takes the last value of
    the key's previous bucket.  Key columns must be non-null.
    """
    out_name = name or f"prev_{value}"
    b = assign_buckets(df, keys, order, num_buckets)
    w = local_window(keys, order)
    local = (
        b.withColumn("_lrn", F.row_number().over(w))
        .withColumn("_lprev", F.lag(value).over(w))
        .withColumn("_blast", F.last(F.struct(F.col(value).alias("v"))).over(whole(w)))
    )
    local = cut_lineage(local)
    summary = local.where(F.col("_lrn") == 1).select(BUCKET, *keys, "_blast")
    carried = summary.withColumn("_carry", F.lag("_blast").over(carry_window(keys))).select(
        BUCKET, *keys, F.col("_carry.v").alias("_carry_v")
    )
    out = join_on(local, carried, [BUCKET, *keys])
    prev = F.when(F.col("_lrn") == 1, F.col("_carry_v")).otherwise(F.col("_lprev"))
    return out.withColumn(out_name, prev).drop(BUCKET, "_lrn", "_lprev", "_blast", "_carry_v")


COPY_CHUNK = 1_000_000


def repeat_rows(df: DataFrame, count: Column, chunk: int | None = None, tasks: int | None = None) -> DataFrame:
    """Each row repeated ``count`` times (none when ``count`` is 0 or less).

    Copies are generated in chunks of at most ``chunk`` rows, so a row
    repeated millions of times never builds one giant array in a task.  With
    ``tasks``, the chunks are first dealt evenly to that many tasks.
    """
    size = F.lit(chunk or COPY_CHUNK).cast("long")
    n = count.cast("long")
    cols = df.columns
    chunked = df.withColumn("_n", n).where(F.col("_n") > 0).withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / size).cast("long")))
    )
    if tasks:
        chunked = chunked.repartition(tasks)
    take = F.least(size, F.col("_n") - F.col("_c") * size)
    return chunked.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), take))).select(*cols)
