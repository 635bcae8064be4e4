"""Text quality from compression against good and bad examples.

Text compresses well with a dictionary of its own kind.  One zstandard
dictionary is built from texts labelled good and one from texts labelled bad;
the normalised difference of the two compressed sizes says which kind a text
is closer to.  A logistic curve over that difference and the compression
ratios, fitted on other labelled rows, turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.texts import add_columns, in_fold, load_documents
from fleet_health.sources.tables import load_table

#: Score from which a text counts as good.
THRESHOLD = 0.7


class CompressedSizes:
    """Features of a text: how far the good and bad dictionaries help to compress it."""

    def __init__(self, good: bytes, bad: bytes, level: int = 3):
        options = {"level": level, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self._good, self._bad = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **options) if d else None
            for d in (good, bad)
        )
        self._plain = zstandard.ZstdCompressor(**options)

    def __call__(self, text: str | None) -> list[float]:
        data = (text or "").encode("utf-8", "replace")
        plain = len(self._plain.compress(data))
        good, bad = (len(c.compress(data)) if c else plain for c in (self._good, self._bad))
        size = max(1, len(data))
        return [(bad - good) / (bad + good), good / size, plain / size, np.log1p(len(data))]


@dataclass
class QualityModel:
    """Dictionaries of both kinds and the weights of the calibration."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms((features - self.centre) / self.scale) @ self.weights, -30, 30)))


def _terms(x: np.ndarray) -> np.ndarray:
    """Constant, features, squares, and products with the size difference."""
    return np.column_stack([np.ones(len(x)), x, x**2, x[:, :1] * x[:, 1:3]])


def _dictionary(samples: list[str], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    data = [s.encode("utf-8", "replace") for s in samples if s]
    try:
        return zstandard.train_dictionary(size, data).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(data)[-size:]


def _calibrate(features: np.ndarray, labels: np.ndarray, ridge: float = 0.5) -> tuple[np.ndarray, ...]:
    """Ridge logistic regression by Newton steps, each halved until the loss falls."""
    centre, scale = features.mean(0), features.std(0) + 1e-6
    x = _terms((features - centre) / scale)
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - labels * z) + ridge * w @ w / 2)

    now = loss(w)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (labels - p) - ridge * w)
        while (then := loss(w + step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        if now - then < 1e-9 * (1 + now):
            break
        w, now = w + step, then
    return centre, scale, w


def train_quality(
    texts: DataFrame,
    labels: DataFrame,
    dictionary_rows: int = 600,
    calibration_rows: int = 4000,
    excerpt: int = 4000,
    dictionary_bytes: int = 32768,
) -> QualityModel:
    """Fit the classifier on a bounded sample of labelled rows.

    ``labels`` holds (doc_id, quality 0/1) and only rows that may be learned
    from.  Half of the keys, by hash, may build the dictionaries:
    ``dictionary_rows`` of each label with an excerpt of up to ``excerpt``
    characters each.  ``calibration_rows`` of the other half, whole, fit the
    curve.  Without any usable label every score is 0.5.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    order = F.xxhash64("doc_id", F.lit("quality"))

    def first(rows: DataFrame, n: int) -> DataFrame:
        return F.broadcast(rows.orderBy(order, "doc_id").limit(n))

    builds = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    chosen = first(known.filter(builds & (F.col("quality") == 1)), dictionary_rows).union(
        first(known.filter(builds & (F.col("quality") == 0)), dictionary_rows)
    )
    at = 1 + F.pmod(order, F.greatest(F.lit(1), F.char_length("text") - excerpt))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("quality", F.substr("text", at.cast("int"), F.lit(excerpt)).alias("text"))
    samples = sorted((r.quality, r.text) for r in rows.filter("text is not null").collect())
    good, bad = (_dictionary([t for q, t in samples if q == label], dictionary_bytes) for label in (1, 0))

    def start():
        sizes = CompressedSizes(good, bad)
        return lambda batch: [[sizes(t) for t in batch]]

    others = first(known.filter(~builds), calibration_rows)
    fitted = add_columns(texts.join(others, "doc_id"), ["text"], "features array<double>", start, keep=["quality"])
    rows = sorted((r.quality, *r.features) for r in fitted.collect())
    table = np.array(rows or [(0.5, 0.0, 0.0, 0.0, 0.0)], dtype=float)
    return QualityModel(good, bad, *_calibrate(table[:, 1:], table[:, 0]))


def score_quality(
    df: DataFrame, model: QualityModel, text: str = "text", score: str = "score", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that a whole text is good, from 0 to 1.

    Null counts as empty, and empty texts get a score too.  Equal texts have
    equal scores.  An input column with the new column's name is replaced.
    """

    def start():
        sizes = CompressedSizes(model.good, model.bad)
        return lambda texts: [model.scores(np.array([sizes(t) for t in texts], dtype=float).reshape(-1, 4))]

    return add_columns(df, [text], f"`{score}` double", start, keep)


def drop_low_quality(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Rows whose text scores ``THRESHOLD`` or more, with the columns they came with."""
    scored = score_quality(df, model, text, "_quality")
    return scored.filter(F.col("_quality") >= THRESHOLD).select(*df.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of one fold in four are never learned from and serve to test the scores."""
    docs = load_documents(spark, folder)
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_quality(docs, load_table(spark, folder, "labels").filter(~held_out))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
