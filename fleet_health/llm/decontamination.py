"""Benchmark decontamination: find test items inside training texts.

The test items form a small BM25 index; every passage of every training text
is a query against it.  Items lie in blocks, and for each word the index knows
the largest score it can add within each block.  Postings are read only for
the blocks where a passage's words could reach the threshold; most passages
have none.  An item that is retrieved counts only if enough of its
question and of its answer stand in the passage word for word.  Of a short
answer, whose few runs of words one edit can break, it is enough that most
words follow the question in order.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.texts import add_columns, load_documents
from fleet_health.sources.tables import load_table

WORD = re.compile(r"\w+")
#: Words from one passage to the next; a passage is twice as long, so an item part of this length lies in one whole.
STEP = 64
#: Share of an item's own BM25 score from which a passage is looked at.
RETRIEVED = 0.5
#: Shares of the question's and the answer's three-word sequences that must occur.
QUESTION, ANSWER = 0.6, 0.5
#: Words up to which an answer is short, share of them that must follow in order, and words by which they may be displaced.
SHORT, IN_ORDER, DISPLACED = 12, 2 / 3, 2
#: Blocks of an index, and characters of test items held in one index.
BLOCKS, INDEX_CHARS = 128, 1_000_000


def shingles(words: list[str], n: int = 3) -> set[tuple[str, ...]]:
    """Distinct runs of ``n`` words; a shorter text is one run."""
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def in_order(part: list[str], words: list[str]) -> float:
    """Largest share of the part's words that occur among the words in the same order."""
    row = [0] * (len(words) + 1)
    for p in part:
        before = 0
        for i, w in enumerate(words, 1):
            before, row[i] = row[i], before + 1 if p == w else max(row[i], row[i - 1])
    return row[-1] / len(part)


def answer_follows(question: list[str], answer: list[str], words: list[str]) -> float:
    """Share of a short answer's words that stand in order where the question's runs of words place it."""
    runs = defaultdict(list)
    for i in range(len(question) - 2):
        runs[tuple(question[i : i + 3])].append(len(question) - i)
    found = zip(range(len(words)), zip(words, words[1:], words[2:]))
    starts = Counter(at + left for at, run in found for left in runs.get(run, ()))
    near = (words[max(0, at - DISPLACED) : at + len(answer) + DISPLACED] for at in starts)
    return max((in_order(answer, part) for part in near), default=0.0)


class ItemIndex:
    """BM25 inverted index of test items with score bounds for blocks of items.

    Scores are shares of what an item scores against its own text.  Long items
    are indexed in parts of ``STEP`` words.
    """

    def __init__(self, items: list[tuple], k1: float = 1.2, b: float = 0.75):
        self.words = [(WORD.findall(q.lower()), WORD.findall(a.lower())) for _, q, a in items]
        self.items = [(key, shingles(q), shingles(a)) for (key, _, _), (q, a) in zip(items, self.words, strict=True)]
        parts = []  # (item, words)
        for item, (_, q, a) in enumerate(items):
            words = WORD.findall(f"{q} {a}".lower())
            parts += [(item, Counter(words[i : i + STEP])) for i in range(0, len(words), STEP)]
        held = Counter(w for _, counts in parts for w in counts)
        self.terms = {w: i for i, w in enumerate(held)}
        mean = sum(sum(c.values()) for _, c in parts) / max(1, len(parts))
        size = max(1, math.ceil(len(parts) / BLOCKS))
        self.postings = [defaultdict(list) for _ in range(math.ceil(len(parts) / size))]
        self.bounds = np.zeros((len(self.terms) + 1, len(self.postings)), dtype=np.float32)  # the last row: other words
        for part, (item, counts) in enumerate(parts):
            length = k1 * (1 - b + b * sum(counts.values()) / mean)
            idf = {w: math.log(1 + (len(parts) - held[w] + 0.5) / (held[w] + 0.5)) for w in counts}
            scores = {w: idf[w] * n * (k1 + 1) / (n + length) for w, n in counts.items()}
            whole, block = sum(scores.values()), part // size
            for w, score in scores.items():
                term = self.terms[w]
                self.postings[block][term].append((part, item, score / whole))
                self.bounds[term, block] = max(self.bounds[term, block], score / whole)

    def reachable(self, terms: np.ndarray) -> np.ndarray:
        """For each passage and block, the most that an item there can score; repeated words count twice at most."""
        distinct = np.unique(np.arange(len(terms)) // STEP * len(self.bounds) + terms)
        step = distinct // len(self.bounds)
        first = np.searchsorted(step, np.arange(step[-1] + 1))
        sums = np.add.reduceat(self.bounds[distinct % len(self.bounds)], first, axis=0)
        return sums[:-1] + sums[1:] if len(sums) > 1 else sums

    def retrieve(self, terms: np.ndarray, blocks: np.ndarray, threshold: float) -> dict[int, float]:
        """Items of these blocks of which a part scores at least the threshold for a passage of these distinct words."""
        found: dict[int, float] = {}
        for block in blocks[self.bounds[np.ix_(terms, blocks)].sum(0) >= threshold]:
            postings, scores = self.postings[block], defaultdict(float)
            for term in terms.tolist():
                for part, item, score in postings.get(term, ()):
                    scores[part, item] += score
            for (_, item), score in scores.items():
                if score >= threshold:
                    found[item] = max(found.get(item, 0.0), score)
        return found

    def search(self, text: str | None) -> list[dict]:
        """Test items that stand in a text, each once, with the word where the best passage begins."""
        words = WORD.findall((text or "").lower())
        if not words or not self.terms:
            return []
        terms = np.fromiter(map(self.terms.get, words, repeat(len(self.terms))), np.int64, len(words))
        slack = RETRIEVED - 1e-4  # for rounding in sums
        could = self.reachable(terms) >= slack
        best: dict[int, dict] = {}
        for passage in np.flatnonzero(could.any(1)).tolist():
            start, end = passage * STEP, min(len(words), (passage + 2) * STEP)
            for item, score in self.retrieve(np.unique(terms[start:end]), np.flatnonzero(could[passage]), slack).items():
                key, question, answer = self.items[item]
                around = max(STEP, len(question) + len(answer))
                near = words[max(0, start - around) : end + around]
                there = shingles(near)
                q, a = (len(s & there) / len(s) if s else 1.0 for s in (question, answer))
                if q >= QUESTION and a < ANSWER and len(self.words[item][1]) <= SHORT:
                    share = answer_follows(*self.words[item], near)
                    a = max(a, share) if share >= IN_ORDER else a
                if q >= QUESTION and a >= ANSWER and score > best.get(item, {"score": 0.0})["score"]:
                    best[item] = {"item_id": key, "word": start, "score": score, "question": q, "answer": a}
        return [best[item] for item in sorted(best)]


def split_items(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Take a plain item's last quarter of words, three at least, as its answer: (key, question, answer)."""
    words = F.split(F.trim(text), r"\s+")
    answer = F.greatest(F.lit(3), F.floor(F.size(words) / 4)).cast("int")
    cut = F.greatest(F.lit(0), F.size(words) - answer)

    def joined(part: Column) -> Column:
        return F.array_join(part, " ")

    return items.select(
        key, joined(F.slice(words, F.lit(1), cut)).alias("question"), joined(F.slice(words, cut + 1, answer)).alias("answer")
    )


def index_items(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over (key, question, answer), each of about ``INDEX_CHARS`` characters.

    However large the benchmark, only one such part passes through the driver
    at a time.  Null and empty items are left out.
    """
    key, question, answer = items.columns
    filled = items.select(key, *(F.coalesce(c, F.lit("")).alias(c) for c in (question, answer)))
    filled = filled.filter(F.concat(question, answer).rlike(r"\w")).distinct()
    chars = filled.agg(F.sum(F.char_length(question) + F.char_length(answer))).first()[0] or 0
    groups = max(1, math.ceil(chars / INDEX_CHARS))
    for group in range(groups):
        part = filled.filter(F.pmod(F.xxhash64(question, answer), F.lit(groups)) == group)
        yield ItemIndex(sorted((tuple(r) for r in part.collect()), key=str))


def find_leaks(df: DataFrame, items: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Rows for each test item that a text contains: the kept columns and the struct ``leak``.

    ``items`` holds (key, question, answer).  A leak has the item's key as
    ``item_id``, the first word of the passage, its score and the overlaps.
    Null and empty texts match nothing.  Each index is searched by its own
    pass over the texts.
    """
    kind = items.schema[items.columns[0]].dataType.simpleString()
    field = f"_leaks array<struct<item_id:{kind},word:int,score:double,question:double,answer:double>>"
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != "leak"]
    parts = []
    for index in index_items(items):

        def start(index=index):
            return lambda texts: [[index.search(t) for t in texts]]

        parts.append(add_columns(df, [text], field, start, kept).select(*kept, F.explode("_leaks").alias("leak")))
    return reduce(DataFrame.union, parts)


def drop_leaks(df: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Rows whose text contains none of the test items, with the columns they came with."""
    clean = df
    for index in index_items(items):

        def start(index=index):
            return lambda texts: [[bool(index.search(t)) for t in texts]]

        clean = add_columns(clean, [text], "_leaks boolean", start).filter("not _leaks").select(*df.columns)
    return clean


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which test items stand in which documents: one row for each pair."""
    leaks = find_leaks(load_documents(spark, folder), split_items(load_table(spark, folder, "benchmark")), keep=["doc_id"])
    return leaks.select("doc_id", "leak.*")
