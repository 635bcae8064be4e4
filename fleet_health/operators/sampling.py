"""Reproducible caps and train/test splits of the complete training rows.

Every decision comes from a seeded hash of a row key (see
``functions.seeded_hash``), never from row order or partitioning, so a rerun
on a different cluster picks the same rows.  Copies of a history line share
their key and therefore their fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health import schema as S
from fleet_health.functions.columns import seeded_hash


def row_key() -> Column:
    """Key of a history line: ``source#_c0``."""
    return F.concat(F.col(S.SOURCE), F.lit("#"), F.col(S.ROW_INDEX))


def run_key() -> Column:
    """Key of a machine run: ``source#machine_id``."""
    return F.concat(F.col(S.SOURCE), F.lit("#"), F.col(S.MACHINE_ID))


def with_hash(df: DataFrame, key: Column | None = None, seed: int = 74, name: str = "h") -> DataFrame:
    """Add the key (``_key``) and its seeded hash."""
    k = row_key() if key is None else key
    return df.withColumn("_key", k).withColumn(name, seeded_hash(F.col("_key"), seed))


def cap_rows(
    df: DataFrame,
    n: int | None = 100_000,
    key: Column | None = None,
    seed: int = 74,
    prefix_bits: int = 16,
) -> DataFrame:
    """Keep the rows whose key is among the ``n`` smallest distinct (hash, key) pairs.

    Adds ``h``.  The cut-off is found without sorting the table or sending
    the top ``n`` through one task: a histogram of distinct keys over the top
    ``prefix_bits`` of the hash (at most 2**prefix_bits rows) locates the
    bucket holding the n-th key, and only that bucket's keys are ordered to
    find the exact cut-off.  The keys are kept from one step to the next, so
    the rows are read and cleaned once for them.  Copies of a kept key are all
    kept.  ``n=None`` keeps everything.
    """
    hashed = with_hash(df, key, seed)
    if n is None:
        return hashed.drop("_key")
    shift = 32 - prefix_bits
    keys = hashed.select("_key", "h").distinct().withColumn("_hb", F.shiftright(F.col("h"), shift)).persist()
    try:
        hist = keys.groupBy("_hb").agg(F.count(F.lit(1)).alias("_c"))
        total = hist.agg(F.sum("_c")).first()[0] or 0
        if total <= n:
            return hashed.drop("_key")
        w = Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_before", F.col("_cum") - F.col("_c"))
        hit = cum.where(F.col("_cum") >= n).orderBy("_hb").first()
        bucket, before = hit["_hb"], hit["_before"]
        need = n - before
        edge = (
            keys.where(F.col("_hb") == bucket)
            .orderBy("h", "_key")
            .limit(int(need))
            .agg(F.max(F.struct("h", "_key")).alias("m"))
            .first()["m"]
        )
    finally:
        keys.unpersist()
    h_cut, key_cut = edge["h"], edge["_key"]
    keep = (F.col("h") < h_cut) | ((F.col("h") == h_cut) & (F.col("_key") <= key_cut))
    return hashed.where(keep).drop("_key")


def split_label(h: Column, train_percent: int = 80) -> Column:
    """``train`` when the hash modulo 100 is below ``train_percent``, else ``test``."""
    return F.when(F.pmod(h, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def split_rows(
    df: DataFrame, key: Column | None = None, train_percent: int = 80, seed: int = 74
) -> DataFrame:
    """Tag each row ``train`` or ``test`` by the seeded hash of its key (``split`` column)."""
    k = row_key() if key is None else key
    return df.withColumn("split", split_label(seeded_hash(k, seed), train_percent))


def split_by_run(df: DataFrame, train_percent: int = 80, seed: int = 74) -> DataFrame:
    """Tag rows by the hash of their run key, so each run falls wholly on one side."""
    return split_rows(df, run_key(), train_percent, seed)


def split_pair(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The train and test sides of a tagged table."""
    return tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")
