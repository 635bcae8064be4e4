"""Exact copies of texts, found without gathering a group of copies in one task.

Texts are equal when they are identical after white space is deleted.  Only
texts whose digest occurs twice can have a copy, so the others stay where they
are.  Of the rest, each task first combines its own equal texts, salted groups
combine what tasks found, and the winners of all salts are combined last.  Every
one of these steps groups by the whole text, so two texts that share a digest
never pass for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_health.llm.texts import load_documents
from fleet_health.operators.ordered import broadcast_if_small
from fleet_health.sources.storage import cut_lineage

#: Parts into which the rows of one text are dealt.
SALTS = 64
#: Digests sent to all executors to leave single texts out early; more are not sent.
BROADCAST_DIGESTS = 500_000


def without_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", "")


def sha256_digest(content: Column) -> Column:
    return F.unhex(F.sha2(content.cast("binary"), 256))


def mark_copies(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256_digest,
) -> DataFrame:
    """For each input row, the row that stays of all those with an equal text.

    Returns (key, ``keep_id``, ``group_size``, ``kept``, ``digest``).  Of equal
    texts the one with the most characters before white space was deleted
    stays, of equally long ones that with the smallest key.  Null and blank
    texts are equal to each other.  A row without a key stays only if it is
    longer than all others of its group; ``keep_id`` is then null.  Rows that
    repeat the key and length of the one that stays are marked ``kept`` too.
    ``key`` is a whole number.  Any ``digest`` gives the same groups.
    """
    content = without_space(F.col(text))
    rows = df.select(
        F.col(key).alias("key"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("size"),
        F.pmod(F.xxhash64(key), F.lit(SALTS)).alias("salt"),
        content.alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    known = cut_lineage(rows.drop("content"))
    repeated = cut_lineage(known.groupBy("digest").count().filter("count > 1").select("digest"))
    few = broadcast_if_small(repeated, BROADCAST_DIGESTS)
    several = rows if few is repeated else rows.join(few, "digest", "left_semi")

    best = F.max(F.struct("size", (-F.col("key")).alias("minus_key"))).alias("best")
    salted = several.groupBy("digest", "salt", "content").agg(best, F.count("*").alias("rows"))
    groups = salted.repartition("digest").groupBy("digest", "content").agg(
        F.max("best").alias("best"), F.sum("rows").alias("rows"), F.collect_set("salt").alias("salts")
    )
    texts = F.count("*").over(Window.partitionBy("digest"))
    groups = groups.withColumn("texts", texts).withColumn("content", F.when(F.col("texts") > 1, F.col("content")))
    groups = cut_lineage(groups.filter("rows > 1 or texts > 1").withColumn("salt", F.explode("salts")).drop("salts"))

    clashing = groups.filter("texts > 1")
    found = known.join(groups.drop("content"), ["digest", "salt"], "left")
    if not clashing.isEmpty():  # different texts with one digest: their rows are told apart by the whole text
        digests = clashing.select("digest").distinct()
        apart = rows.join(digests, "digest", "left_semi").join(clashing, ["digest", "salt", "content"])
        alone = known.join(digests, "digest", "left_anti").join(groups.drop("content"), ["digest", "salt"], "left")
        found = alone.unionByName(apart.drop("content"))
    stays = F.when(F.col("best").isNull(), F.col("key")).otherwise(-F.col("best.minus_key"))
    return found.select(
        F.col("key").alias(key),
        stays.alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        (F.col("best").isNull() | (F.col("key").eqNullSafe(stays) & (F.col("size") == F.col("best.size")))).alias("kept"),
        "digest",
    )


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and the digest of its text."""
    marked = mark_copies(load_documents(spark, folder))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
