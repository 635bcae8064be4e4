"""Exact Jaccard join of documents on word n-grams, with adaptive multi-match prefixes.

Two sets with a large overlap also share members among the first ones of any
fixed order, so only short prefixes need comparing.  N-grams that many
documents hold come last in the order.  Where a document's prefix still holds
common ones, it would meet many candidates; such a document gets a longer
prefix, and a pair must then share as many prefix members more before its full
sets are compared.  No link is lost.

Posting lists are not expanded into pairs.  Their members are first compared
with one central member, then with members that were edited at the same places;
those that this connects, directly or through others, are one group already, and
only pairs with the rest remain.  Documents
with too many prefix members that no other prefix holds have too few left to
share, and are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_health.llm.components import connect
from fleet_health.llm.texts import add_columns, load_documents
from fleet_health.operators.ordered import broadcast_if_small
from fleet_health.sources.storage import cut_lineage

#: The order puts the commonest n-grams last: those met this often at least, as many as this at most.
COMMON, COMMON_KEPT = 10, 500_000
#: N-grams counted together within a task; what occurs fewer than ``SEEN`` times among them is not reported.
COUNTED, SEEN = 2_000_000, 3
#: Most prefix members a pair may have to share.
MOST_MATCHES = 6
#: In posting lists from this length on, every member is compared with the centre, in shorter ones those that may be similar by this list.
LONG_LIST = 12
#: Keys sent to all executors to pick out texts; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them stay distinct and their order is random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``size`` words, rising.

    Words are parted by ASCII white space and A-Z count as a-z.  A text with
    fewer words is one run; one without words has none.
    """
    words = (text or "").encode("utf-8").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)])
    return np.unique(runs)


def set_hash(hashes: np.ndarray) -> int:
    """One signed 64-bit hash that stands for the whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64))


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """A sketch of about one bit a member: whether an odd number of members falls on each bit.

    Two sketches differ in no more bits than their sets differ in members.
    The width is a power of two; the exclusive or of a sketch's halves is the
    sketch of half the width.
    """
    width = 64 << max(0, (len(hashes) - 1).bit_length() - 6)
    odd = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def common_shingles(df: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Common n-grams by hash, and how often they occur in different sets.

    Every text is counted.  Each task reports what it meets repeatedly, so
    counts are a little low; they only set the order and the prefix lengths,
    on which no result depends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, met = [], 0, set()

        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            often = counts >= SEEN
            return pa.RecordBatch.from_arrays(
                [pa.array(values[often].astype(np.int64)), pa.array(counts[often])], names=["shingle", "sets"]
            )

        for batch in batches:
            for value in batch.column(0):
                hashes = shingle_hashes(value.as_py(), size)
                if (known := set_hash(hashes)) not in met:
                    met.add(known)
                    held.append(hashes)
                    total += len(hashes)
                if total >= COUNTED:
                    yield repeated()
                    held, total, met = [], 0, set()
        yield repeated()

    counts = df.select(text).mapInArrow(run, "shingle long, sets long").groupBy("shingle").agg(F.sum("sets").alias("sets"))
    rows = counts.filter(F.col("sets") >= COMMON).orderBy(F.desc("sets"), "shingle").limit(COMMON_KEPT).toArrow()
    hashes = rows.column("shingle").to_numpy().astype(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows.column("sets").to_numpy()[order]


def choose_prefix(hashes: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many members a document's pairs must share, and its prefix for that.

    One more required match makes the prefix one longer.  The estimated cost
    is the length of the posting lists plus the candidates left to compare,
    taken as falling in proportion to the matches required.
    """
    need = -(-percent * len(hashes) // 100)  # what a similar set shares at least
    sets = np.zeros(len(hashes), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        sets = np.where(common[at] == hashes, counts[at], 0)
    most = min(MOST_MATCHES, need)
    order = np.argsort(sets, kind="stable")[: len(hashes) - need + most]
    lists = np.cumsum(sets[order])[len(hashes) - need :]
    matches = 1 + int(np.argmin(lists * (1 + 8 / np.arange(1, most + 1)))) if lists[0] else 1
    return matches, hashes[order][: len(hashes) - need + matches]


def _shared_at_least(a: Column, b: Column, percent: int) -> Column:
    """Members that two sets of these sizes share if they are similar enough."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent) - F.lit(1e-9))


def _of_like_size(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _apart(alone: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether a set has so many members of its own that a similar one of the other size is out of reach."""
    return alone > size - _shared_at_least(size, other, percent)


def _prefix_end(size: Column, other: Column, matches: Column, percent: int) -> Column:
    """Position in the order before which a set shares ``matches`` members with a similar one of the other size."""
    return size - _shared_at_least(size, other, percent) + matches


def _differing_words(a: Column, b: Column) -> Column:
    """Exclusive or of two parity sketches, at the smaller width; holds nulls if one is over twice as wide."""

    def xor(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))

    def fold(x: Column, other: Column) -> Column:
        half = F.greatest((F.size(x) / 2).cast("int"), F.lit(1))
        return F.when(F.size(x) > F.size(other), xor(F.slice(x, 1, half), F.slice(x, half + 1, half))).otherwise(x)

    return xor(fold(a, b), fold(b, a))


def _differing_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two parity sketches differ; null if one is over twice as wide."""
    return F.aggregate(_differing_words(a, b), F.lit(0), lambda total, word: total + F.bit_count(word))


def _places(words: Column) -> Column:
    """Numbers of the bits that are set."""
    places = F.sequence(F.lit(0), F.lit(63))
    return F.flatten(F.transform(words, lambda w, i: F.transform(F.filter(places, lambda p: F.getbit(w, p) == 1), lambda p: i * 64 + p)))


def _nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def similar_sets(pairs: DataFrame, rows: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set hashes whose full sets are similar enough.

    Pairs whose sketches already differ too much are put aside first.  For the
    others the texts are read, one for each set, and the full sets compared.
    """
    sketches = rows.join(_nodes(pairs), "node", "left_semi").groupBy("node")
    sketches = cut_lineage(sketches.agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("bits").alias("bits")))
    left, right = (sketches.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")
    differ = F.coalesce(_differing_bits(F.col("bits_a"), F.col("bits_b")), F.lit(0)).cast("long")
    like = differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")).cast("long") * (100 - percent)
    pairs = cut_lineage(pairs.join(left, "a").join(right, "b").filter(like).select("a", "b"))
    keys = sketches.join(_nodes(pairs), "node", "left_semi").select("key").distinct()
    sets = sets_of(broadcast_if_small(cut_lineage(keys), BROADCAST_KEYS))
    left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"in_{c}")) for c in "ab")
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - shared
    return both.filter(shared * 100 >= union * percent).select("a", "b").distinct()


def edited_alike(shared: DataFrame, linked: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a set outside its group and a member of the group that was changed at the same place.

    Two copies with several edits each may be similar only because some edits
    coincide.  The group of a set is that of the centre of its longest posting
    list.  Every set is described by the sketch bits in which it differs from
    one member of the group; for each such bit, the sets outside are paired
    with the one member inside that differs in this bit and in fewest others.
    """
    col = F.col
    lists = shared.filter(col("listed") >= LONG_LIST).groupBy("node").agg(F.max(F.struct("listed", "centre.node")).alias("longest"))
    centres = linked.select(col("node").alias("to"), col("root").alias("group"))
    placed = lists.select("node", col("longest.node").alias("to")).join(linked, "node", "left").join(centres, "to", "left")
    placed = placed.select("node", F.coalesce("root", "node").alias("root"), F.coalesce("group", "to").alias("group"))
    placed = cut_lineage(placed)
    wanted = placed.select("node").union(placed.select("group")).distinct()
    sketches = rows.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))
    sketches = cut_lineage(sketches)
    groups = sketches.select(col("node").alias("group"), col("n").alias("n_group"), col("bits").alias("bits_group"))
    both = placed.join(sketches, "node").join(groups, "group")
    both = both.withColumn("differ", _differing_bits(col("bits"), col("bits_group")))
    # Sets that are each similar to a third differ from one another by twice as much at most.
    both = both.filter(col("differ").cast("long") * (100 + percent) <= 2 * (col("n") + col("n_group")).cast("long") * (100 - percent))
    places = F.explode(_places(_differing_words(col("bits"), col("bits_group")))).alias("place")
    changed = cut_lineage(both.select("group", "node", "differ", (col("root") == col("group")).alias("inside"), places))
    nearest = changed.filter("inside").groupBy("group", "place").agg(F.min(F.struct("differ", "node")).alias("nearest"))
    met = changed.filter("not inside").join(nearest, ["group", "place"])
    return cut_lineage(met.select(col("node").alias("a"), col("nearest.node").alias("b")).distinct())


def shared_members(member: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets which may be similar by their prefixes and are not yet connected.

    A pair is taken at the first prefix member that it shares.  For similar
    sets it lies where one match is enough, so the commoner members behind,
    which only lengthen a prefix for more matches, bring no pairs together.
    """
    x, y = member.filter("not near").alias("x"), member.filter("not centre").alias("y")
    col = F.col
    conditions = [
        col("x.token") == col("y.token"),
        col("x.root") != col("y.root"),
        col("y.near") & (col("x.node") != col("y.node")) | (col("x.node") < col("y.node")),
        _of_like_size(col("x.n"), col("y.n"), percent),
    ]
    # The prefix that ends first in the common order shows all that it shares with the other set.
    x_apart, y_apart = (_apart(col(f"{a}.alone"), col(f"{a}.n"), col(f"{b}.n"), percent) for a, b in ("xy", "yx"))
    conditions.append(~(x_apart & y_apart))
    for one, other in (("x", "y"), ("y", "x")):
        end = _prefix_end(col(f"{one}.n"), col(f"{other}.n"), F.lit(1), percent)
        conditions.append(col(f"{one}.at") < end)
        # Each further match must lie at most one place further on.
        for more in range(1, MOST_MATCHES):
            enough = F.least("x.matches", "y.matches") <= more
            conditions.append(enough | (F.get(f"{one}.held.at", F.lit(more)) < end + more))
    first = F.get(F.array_intersect("x.held.token", "y.held.token"), F.lit(0))
    conditions.append(F.coalesce(first, "x.token") == col("x.token"))
    return x.join(y, reduce(lambda a, b: a & b, conditions)).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    )


def link_similar(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: int = 4,
    percent: int = 85,
    mark: Column | None = None,
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns (key, ``n_shingles``, ``component_id``) for each input row: the
    size of its set and the smallest key reachable over links, its own
    included.  Links between different sets are exact; equal sets are one
    node.  Documents without words, and rows without a key, link with nothing.
    ``mark`` is a value of each input row to return as ``mark`` with it.
    """
    common, counts = common_shingles(df, text, size)

    def start():
        def describe(texts):
            sets = [shingle_hashes(t, size) for t in texts]
            chosen = [choose_prefix(s, common, counts, percent) if len(s) else (0, s) for s in sets]
            nodes = [set_hash(s) if len(s) else None for s in sets]
            return [[len(s) for s in sets], nodes, [m for m, _ in chosen], [p.astype(np.int64) for _, p in chosen], [parity_bits(s) for s in sets]]

        return describe

    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"), (F.lit(0) if mark is None else mark).alias("mark"))
    fields = "n int, node long, matches int, prefix array<long>, bits array<long>"
    rows = cut_lineage(add_columns(source, ["text"], fields, start, keep=["key", "mark"]))
    known = rows.filter("node is not null and key is not null")

    def sets_of(keys: DataFrame) -> DataFrame:
        def hashes():
            def every(texts):
                sets = [shingle_hashes(t, size) for t in texts]
                return [[set_hash(s) for s in sets], [s.astype(np.int64) for s in sets]]

            return every

        return add_columns(source.join(keys, "key"), ["text"], "node long, shingles array<long>", hashes, keep=[])

    token = Window.partitionBy("token")
    postings = known.dropDuplicates(["node"]).select("node", "n", "matches", F.posexplode("prefix").alias("at", "token"))
    listed = postings.withColumn("listed", F.count("*").over(token)).withColumn(
        "centre", F.min(F.struct("at", "node", "n", "matches")).over(token)
    )
    shared = cut_lineage(listed.filter("listed > 1"))

    col = F.col
    matches = F.least("matches", "centre.matches")
    meets = (col("at") < _prefix_end(col("n"), col("centre.n"), matches, percent)) & (
        col("centre.at") < _prefix_end(col("centre.n"), col("n"), matches, percent)
    )
    spokes = shared.filter((col("node") != col("centre.node")) & _of_like_size(col("n"), col("centre.n"), percent))
    spokes = spokes.filter((col("listed") >= LONG_LIST) | meets)
    spokes = cut_lineage(spokes.select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct())
    # Members that these links connect with their list's centre, directly or not, need no comparing with each other.
    linked = connect(similar_sets(spokes, known, sets_of, percent))
    alike = edited_alike(shared, linked, known, percent)
    linked = connect(similar_sets(alike, known, sets_of, percent).union(linked))
    centres = linked.select(F.col("node").alias("to"), F.col("root").alias("centre_root"))
    member = shared.withColumn("to", F.col("centre.node")).join(linked, "node", "left").join(centres, "to", "left")
    # A set's first members that others hold too, with their places in its order.
    held = shared.groupBy("node").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("at", "token"))), 1, MOST_MATCHES).alias("held"), F.count("*").alias("times")
    )
    alone = col("n") - F.ceil(col("n") * percent / 100) + col("matches") - col("times")
    root = F.coalesce("root", "node")
    member = member.join(held, "node").select(
        "token", "node", "n", "matches", "at", "held", alone.alias("alone"), root.alias("root"),
        (root == F.coalesce("centre_root", "to")).alias("near"), (col("node") == col("to")).alias("centre"),
    )
    pairs = cut_lineage(shared_members(member, percent).distinct())
    roots = connect(similar_sets(pairs, known, sets_of, percent).union(linked))

    firsts = known.groupBy("node").agg(F.min("key").alias("first")).join(roots, "node", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "node"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    component = firsts.join(smallest, "root").select("node", "component_id")
    return rows.join(component, "node", "left").select(
        col("key").alias(key),
        col("n").cast("long").alias("n_shingles"),
        F.when(col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id"),
        *([] if mark is None else ["mark"]),
    )


def keep_one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-equal texts, the one with the smallest key, with the columns it came with.

    Rows that repeat both key and text count once.  Rows without a key or
    without words stay.
    """
    same = ["key", "mark"]
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("mark"))
    linked = link_similar(df, key, text, size, percent, mark=F.xxhash64(text))
    spare = linked.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("key"), "mark").distinct()
    kept = rows.join(broadcast_if_small(cut_lineage(spare), BROADCAST_KEYS), same, "left_anti")
    times = rows.filter("key is not null").groupBy(same).count()
    repeated = broadcast_if_small(cut_lineage(times.filter("count > 1").select(same)), BROADCAST_KEYS)
    once = kept.join(repeated, same, "left_anti").select("row")
    return once.union(kept.join(repeated, same, "left_semi").dropDuplicates(same).select("row")).select("row.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: four-word runs, similarity 0.85 or more."""
    return link_similar(load_documents(spark, folder))
