"""Periodic runs, fill-in-the-middle texts and exact copies against slow, plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleet_health.llm import exact_copies, fill_in_middle, periodic_runs


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every run, by comparing all words at all distances."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if len(part) >= max(least, 2 * period) and not smaller:
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_runs_equal_comparing_all_distances(data):
    words = data.draw(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40))
    if words and data.draw(st.booleans()):
        words += words[data.draw(st.integers(0, len(words) - 1)) :] * data.draw(st.integers(1, 4))
    assert periodic_runs.find_runs(words) == plain_runs(words, 12)
    assert periodic_runs.runs_of(words, 2) == plain_runs(words, 2)


def test_long_text_of_one_word_is_one_run():
    assert periodic_runs.find_runs([b"a"] * 300_000) == [(0, 300_000, 1)]


def test_run_report(spark):
    line = "one two three four five six"
    texts = [None, "", " \n", f"start {line}\n{line} end", "a " * 11, "a " * 12, f"{line}\v{line} x {line}\f{line}"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert [got[i].n_runs for i in range(7)] == [0, 0, 0, 1, 0, 1, 2]
    assert (got[3].start, got[3].length, got[3].period, got[3].exponent_milli) == (1, 12, 6, 2000)
    assert (got[6].start, got[6].length, got[0].start, got[0].exponent_milli) == (0, 12, None, None)
    assert got[3].runs_sha256 == hashlib.sha256(b"1,12,6\n").hexdigest()
    assert got[3].collapsed_sha256 == hashlib.sha256(f"start {line} end".encode()).hexdigest()
    assert got[0].runs_sha256 == got[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def plain_middle_last(doc_id: int, text: str) -> tuple:
    """The same transformation from a list of all units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars", [1, 3, 65_536])
def test_middle_last_equals_cutting_a_list_of_units(spark, frame_chars):
    rnd = random.Random(5)
    pieces = ["word", "é", " ", "\n", "X", "ſ", "K", "😀", "<", "P", ">", "_", "longerword"]
    texts = [None, "", "a", "has <M> inside", "<P", "word" * 50_000 if frame_chars > 3 else "word" * 50]
    texts += ["".join(rnd.choices(pieces, k=rnd.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    made = fill_in_middle.fill_in_middle(fill_in_middle.store_frames(docs, frame_chars=frame_chars))
    rows = made.withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_middle_last(r.doc_id, text)
        assert r.restored == text and r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()


def plain_copies(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    groups: dict[str, list] = {}
    for key, text in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), key))
    return {
        key: (min(group)[1], len(group), key == min(group)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, group in groups.items()
        for _, key in group
    }


@pytest.fixture(scope="module")
def copied_texts():
    rnd = random.Random(3)
    texts = [None, "", " \t", "a b", "ab ", "a b", "A b", "x" * 200_000, "x" * 200_000 + "\n"]
    texts += ["the hot text"] * 300 + ["the hot  text"] * 3
    texts += ["".join(rnd.choices("ab \n", k=rnd.randrange(1, 7))) for _ in range(600)]
    return list(enumerate(texts))


def test_copies_equal_plain_grouping(spark, tmp_path, copied_texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in copied_texts], "doc_id long, text string, salt string")
    docs.repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = exact_copies.copy_report(spark, str(tmp_path)).collect()
    assert len(got) == len(copied_texts)
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_copies(copied_texts)


def test_texts_that_share_a_digest_are_no_copies(spark, copied_texts):
    docs = spark.createDataFrame(copied_texts, "doc_id long, text string")
    weak = exact_copies.mark_copies(docs, digest=lambda content: F.substring(content, 1, 1))
    expected = {key: values[:3] for key, values in plain_copies(copied_texts).items()}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in weak.collect()} == expected


def test_copies_without_keys_or_rows(spark):
    rows = [(None, "a  b"), (1, "a b"), (1, "a b"), (None, "c"), (2, "c")]
    got = exact_copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 3, True), (0, 2, 2, False), (1, 0, 3, False), (1, 0, 3, False), (2, 2, 2, True),
    ]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.mark_copies(empty).count() == 0
    assert periodic_runs.run_report(empty).count() == 0
    assert fill_in_middle.fill_in_middle(fill_in_middle.store_frames(empty)).count() == 0
