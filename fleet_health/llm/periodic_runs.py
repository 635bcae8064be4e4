"""Periodic runs of words: stretches in which the same words come round again and again.

A suffix automaton holds all repeated word sequences of a stretch of text.  Its
links form a tree; each word, read in order, takes the path from its own state to
the root and leaves its position there.  The path falls into segments last taken
by one earlier word each.  Where that word lies no further back than the segment
is long, the text between repeats at once: a square, which belongs to exactly one
run.  A link-cut tree finds and recolours the segments in logarithmic time a word.

Each word of a run lies in a short word sequence that occurs again nearby, so only
stretches made of such sequences enter the automaton.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.texts import add_columns

#: Words that a run has at least, besides two whole periods.
LEAST_WORDS = 12

Run = tuple[int, int, int]


class LinkTree:
    """The links of a suffix automaton as a link-cut tree.

    Each preferred path is a splay tree ordered by depth.  Its root carries the
    position of the word that took the path last.
    """

    def __init__(self, links: list[int]):
        self.parent = links
        self.left = [0] * len(links)
        self.right = [0] * len(links)
        self.taken = [0] * len(links)

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree; the position moves with the root."""
        parent, left, right = self.parent, self.left, self.right
        y = parent[x]
        if not y or (left[y] != x and right[y] != x):
            return
        while True:
            z = parent[y]
            inner = z and (left[z] == y or right[z] == y)
            if inner:
                top, up = z, parent[z]
                if (left[z] == y) == (left[y] == x):  # both turn the same way: the upper edge first
                    if left[z] == y:
                        b = left[z] = right[y]
                        right[y] = z
                    else:
                        b = right[z] = left[y]
                        left[y] = z
                    if b:
                        parent[b] = z
                    parent[z] = y
                    if left[y] == x:
                        b = left[y] = right[x]
                        right[x] = y
                    else:
                        b = right[y] = left[x]
                        left[x] = y
                    if b:
                        parent[b] = y
                    parent[y] = x
                else:
                    if left[y] == x:
                        b, c = right[x], left[x]
                        left[y], right[z] = b, c
                        left[x], right[x] = z, y
                    else:
                        b, c = left[x], right[x]
                        right[y], left[z] = b, c
                        left[x], right[x] = y, z
                    if b:
                        parent[b] = y
                    if c:
                        parent[c] = z
                    parent[y] = parent[z] = x
            else:
                top, up = y, z
                if left[y] == x:
                    b = left[y] = right[x]
                    right[x] = y
                else:
                    b = right[y] = left[x]
                    left[x] = y
                if b:
                    parent[b] = y
                parent[y] = x
            parent[x] = up
            if up:
                if left[up] == top:
                    left[up] = x
                elif right[up] == top:
                    right[up] = x
                else:
                    up = 0
            if not up:
                self.taken[x] = self.taken[top]
                return
            y = up

    def take(self, x: int, position: int) -> list[tuple[int, int]]:
        """Leave a position on the path from ``x`` to the root.

        Returns (deepest node, position left there before) for each segment.
        """
        parent, right, taken, splay = self.parent, self.right, self.taken, self.splay
        segments, below, node = [], 0, x
        while node:
            splay(node)
            before = taken[node]
            if before:
                segments.append((node, before))
            if right[node]:
                taken[right[node]] = before
            right[node] = below
            below, node = node, parent[node]
        splay(x)
        taken[x] = position
        return segments


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Links and longest lengths by state, and the state of each prefix.

    State 1 stands for the empty sequence; a link of 0 or 1 ends a path.
    """
    links, lengths, following, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        state = len(links)
        links.append(1)
        lengths.append(lengths[last] + 1)
        following.append({})
        p = last
        while p and word not in following[p]:
            following[p][word] = state
            p = links[p]
        if p:
            q = following[p][word]
            if lengths[q] == lengths[p] + 1:
                links[state] = q
            else:
                copy = len(links)
                links.append(links[q])
                lengths.append(lengths[p] + 1)
                following.append(following[q].copy())
                links[q] = links[state] = copy
                while p and following[p].get(word) == q:
                    following[p][word] = copy
                    p = links[p]
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


def runs_of(words: Sequence[int], least: int = LEAST_WORDS) -> list[Run]:
    """All runs (start, length, smallest period) of a word sequence, by start, then period."""
    links, lengths, prefixes = suffix_automaton(words)
    tree = LinkTree([0 if link == 1 else link for link in links])  # the empty sequence is on no path
    ends = {}
    for end, state in enumerate(prefixes, 1):
        for node, before in tree.take(state, end):
            period, same = end - before, lengths[node]
            if same >= period:  # a square; the run goes on as long as its start is met again
                ends[end - period - same, period] = end
    return sorted((start, end - start, period) for (start, period), end in ends.items() if end - start >= least)


def repeating_stretches(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which no run lies.

    In a run of ``least`` words or more, each word lies in a sequence of
    ``least`` / 2 words that the run holds again.
    """
    size = max(1, least // 2)
    count = len(words) - size + 1
    if count < 2:
        return []
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    first, second = order[:-1][same], order[1:][same]  # neighbouring places of one sequence
    while len(first):
        change = np.zeros(len(words) + 1, np.int64)
        places = np.union1d(first, second)
        change[places] += 1
        change[places + size] -= 1
        inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        near = np.searchsorted(edges, first, "right") == np.searchsorted(edges, second, "right")
        if near.all():
            return [(int(a), int(b)) for a, b in edges.reshape(-1, 2) if b - a >= least]
        first, second = first[near], second[near]
    return []


def find_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[Run]:
    """All runs of a text's words: stretches of smallest period q and at least max(``least``, 2 q) words.

    No neighbouring word extends a run.
    """
    if len(words) < least:
        return []
    numbers: dict[bytes, int] = {}
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    return [
        (start + at, length, period)
        for start, end in repeating_stretches(coded, least)
        for at, length, period in runs_of(coded[start:end].tolist(), least)
    ]


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, covered in zip(words, np.cumsum(change), strict=False) if not covered]


def add_periodic_runs(df: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Add every text's ``runs`` and ``collapsed``, the text with each run cut down to its first period.

    ``runs`` holds (start, length, period) in words, by start, then period.
    Words are parted by ASCII white space and compared exactly; ``collapsed``
    joins those that stay by single spaces.  Null and blank texts have no runs
    and an empty ``collapsed``.  Input columns with the new columns' names are
    replaced.
    """

    def start():
        def describe(texts):
            found, collapsed = [], []
            for value in texts:
                words = (value or "").encode().split()
                runs = find_runs(words, least)
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                collapsed.append(b" ".join(without_repeats(words, runs) if runs else words).decode())
            return found, collapsed

        return describe

    fields = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return add_columns(df, [text], fields, start)


def run_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each text its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period; a text without runs has nulls there.  ``exponent_milli`` is the
    number of periods in thousandths, rounded down.
    """
    found = add_periodic_runs(df.select(F.col(key).alias("key"), F.col(text).alias("text")))
    ranked = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("longest", F.array_max(ranked))
    return found.select(
        F.col("key").alias(key),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
