"""Document fingerprints from Lempel-Ziv phrases.

A compressor of the Lempel-Ziv family cuts a text into phrases, each one
character longer than a phrase it has met before.  Texts that would compress
well together share many phrases.  The fingerprint keeps the smallest hashes
of a document's phrase set; two fingerprints estimate the share of phrases
that both documents have.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.texts import add_columns, load_documents

#: Hashes kept for each document.
KEPT = 128
#: State of a phrase without bytes.
START = 84696351


def parse_phrases(data: bytes, phrases: set[int], before: set[int] | frozenset = frozenset(), at: int = START) -> int:
    """Add the phrases of ``data`` that ``before`` lacks to the set.

    A phrase stands as a 30-bit hash that grows with each byte, so no pieces
    of text are copied.  Returns the state of the unfinished last phrase, from
    which parsing can go on with more data.
    """
    for byte in data:
        at = (at * 16777619 ^ byte) & 0x3FFFFFFF
        if at not in phrases and at not in before:
            phrases.add(at)
            at = START
    return at


def smallest_hashes(phrases: set[int], kept: int = KEPT) -> np.ndarray:
    """The ``kept`` smallest hashes of the phrases, rising, mixed so that their order says nothing about the text."""
    mixed = np.fromiter(phrases, np.uint32, len(phrases)) * np.uint32(2654435769)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(2246822519)
    mixed ^= mixed >> np.uint32(13)
    return np.sort(np.partition(mixed, kept)[:kept] if len(mixed) > kept else mixed)


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of common phrases (0 to 1); two empty documents are alike."""
    both = np.union1d(a, b)[:kept]
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True)).mean()) if len(both) else 1.0


def to_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u4")


def fingerprint_documents(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` for each row's whole text.

    Equal texts have equal fingerprints.  Null counts as empty, and empty
    texts have an empty fingerprint.  An input column of that name is replaced.
    """

    def mark(text: str | None) -> str:
        phrases: set[int] = set()
        parse_phrases((text or "").encode("utf-8"), phrases)
        return to_text(smallest_hashes(phrases))

    return add_columns(df, [text], "fingerprint string", lambda: lambda texts: [[mark(t) for t in texts]], keep)


class _Parsed:
    """One document: its fingerprint, and its phrases up to where its edited copy departs."""

    def __init__(self, doc_id: int | None, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.changed = len(self.text) // 2
        self.same = self.text[: len(self.text) - self.changed]
        self.phrases: set[int] = set()
        self.state = parse_phrases(self.same.encode("utf-8"), self.phrases)
        self.smallest = smallest_hashes(self.phrases)
        self.hashes = self._with(self.text[len(self.same) :])

    def _with(self, rest: str) -> np.ndarray:
        more: set[int] = set()
        parse_phrases(rest.encode("utf-8"), more, self.phrases, self.state)
        return np.union1d(self.smallest, smallest_hashes(more))[:KEPT]

    def compared(self, following: _Parsed) -> tuple:
        rest = following.text[: self.changed]
        edited = self._with(rest)
        return (
            self.doc_id,
            len(self.text),
            hashlib.sha256((self.same + rest).encode("utf-8")).hexdigest(),
            to_text(self.hashes),
            to_text(edited),
            likeness(self.hashes, edited),
            likeness(self.hashes, following.hashes),
        )


def with_next_rows(df: DataFrame, key: str, pieces: int) -> DataFrame:
    """Put each row into the same partition as the next one by ``key``, with a single exchange.

    The keys are cut into about ``pieces`` ranges.  Each range also gets the
    first row of the range after it (the last: the first of all), marked
    ``follows``.  Rows come sorted by ``piece``, ``follows`` and ``key``.
    Only the ranges' limits and first keys, a few numbers for each, pass
    through the driver.
    """
    number = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    at = df.select(F.col(key).cast("double").alias("at")).filter("at is not null")
    limits = at.approxQuantile("at", [i / pieces for i in range(1, pieces)], 0.2 / pieces) if pieces > 1 else []
    cuts = [float("-inf"), *sorted({0.0, *limits}), float("inf")]  # also without limits there are two ranges
    cut = Bucketizer(splits=cuts, inputCol="_at", outputCol="_piece").transform(df.withColumn("_at", number))
    firsts = cut.groupBy("_piece").agg(F.min("_at").alias("_at")).orderBy("_piece").collect()
    before = [(first["_at"], firsts[i - 1]["_piece"]) for i, first in enumerate(firsts)]
    also = df.sparkSession.createDataFrame(before, "_at double, _before double")  # one row for each range
    own = F.struct(F.col("_piece").alias("piece"), F.lit(False).alias("follows"))
    other = F.struct(F.col("_before").alias("piece"), F.lit(True).alias("follows"))
    places = F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, other))
    placed = cut.join(F.broadcast(also), "_at", "left").withColumn("place", F.explode(places))
    return placed.select("place.piece", "place.follows", *df.columns)


def compare_with_edits(df: DataFrame, pieces: int) -> DataFrame:
    """Fingerprint each document, an edited copy, and the next document by ``doc_id``.

    The copy's last half is replaced by the beginning of the next document.
    Returns one row for each input row with both fingerprints and how alike
    they are.  Rows that repeat an id follow one another by text; rows without
    an id come first; a lone document is followed by itself.
    """
    rows = with_next_rows(df.select("doc_id", "text"), "doc_id", pieces)
    dealt = rows.repartition(max(1, pieces // 4), "piece").sortWithinPartitions("piece", "follows", "doc_id", "text")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, piece, done = None, None, False
        for batch in batches:
            found = []
            for at in range(batch.num_rows):
                here, follows, doc_id, text = (batch.column(c)[at].as_py() for c in range(4))
                if here != piece:
                    last, piece, done = None, here, False
                if done:
                    continue  # a range needs one row of the next one
                row = _Parsed(doc_id, text)
                if last is not None:
                    found.append(last.compared(row))
                last, done = row, follows
            columns = list(zip(*found, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
            )

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    return dealt.mapInArrow(run, schema)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with their likeness."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edits(load_documents(spark, folder), 4 * partitions)
