"""License scan, pseudonyms, leaks, similarity groups and the pipeline on small rows."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleet_health.llm import components, decontamination, jaccard, licenses, pseudonyms

WORDS = [f"w{i}" for i in range(500)]


def text_of(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choices(WORDS, k=n))


def test_license_names_and_notices(spark):
    rows = [
        (1, "Released under the MIT-License. mit license"),
        (2, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        (3, "free of charge: permission to granted hereby is any copy"),  # its words, but not in their places
        (4, None),
        (5, ""),
        (6, "GNU General Public\nLicense; All rights reserved. mit licenseé"),
        (7, "no such thing"),
        (7, "no such thing"),
        (7, "but this has the Apache License"),
        (None, "mit license"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got if r.n_base)
    assert found == [
        (0, 2, 1, 0, 0, "mit", "mit"),
        (1, 7, 2, 3, 5, "mit", "mit"),
        (6, 9, 1, 1, 1, "gpl", "gpl,reserved"),
        (7, 6, 1, 4, 4, "apache", "apache"),
    ]
    rest = {(r.doc_id, r.n_words): (r.labels, r.first_word) for r in got if not r.n_base}
    assert rest == {(2, 16): ("mit", None), (3, 10): ("", None), (4, 0): ("", None), (5, 0): ("", None), (7, 3): ("", None)}
    assert len(got) == len(rows)
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


# The personal values below are made up for these tests.
def test_pseudonyms_keep_format_and_link(spark):
    rows = [
        (1, "card 4785380592391139, born 1984-02-29, call +1 (602) 555-9039"),
        (2, "card 4785 3805 9239 1139, born 29.02.1984, call 602-555-9039"),
        (3, "order 4785380592391138, version 1.2.3.4.5, 2023-02-30, 1850-01-01"),  # none of them personal
        (4, "from 152.143.123.131 by spgld.59@mail5.example.com, 123-45-6789"),
        (5, None),
        (6, ""),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_replaced", F.lit("old"))
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "made-up key").collect()}
    first, second = (re.findall(r"[\d][\d ().\-]*\d", got[i].text) for i in (1, 2))
    assert re.fullmatch(r"card \d{16}, born \d{4}-\d\d-\d\d, call \+1 \(\d{3}\) \d{3}-\d{4}", got[1].text)
    assert luhn(first[0]) and first[0] != "4785380592391139" and first[0] == second[0].replace(" ", "")
    year, month, day = first[1].split("-")
    assert second[1] == f"{day}.{month}.{year}"
    assert re.sub(r"\D", "", got[1].text)[-10:] == re.sub(r"\D", "", got[2].text)[-10:]
    assert (got[3].text, got[3].n_replaced) == (rows[2][1], 0)
    assert re.fullmatch(r"from [\d.]+ by [a-z]{5}\.\d\d@mail5\.example\.com, \d{3}-\d\d-\d{4}", got[4].text)
    assert got[4].n_replaced == 3
    assert (got[5].text, got[6].text) == (None, "")
    other = pseudonyms.pseudonymise(df, "another made-up key").filter("doc_id = 1").first().text
    assert other != got[1].text


def test_numbers_beside_a_card_stay_apart(spark):
    """Made-up cards with security codes, expiry dates and other numbers around them."""
    plain, fours, long = "4785380592391139", "4785 3805 9239 1139", "6222 0212 3456 7890 128"
    assert luhn(plain) and luhn(long) and not luhn(long[:19])
    around = ["{} 123", "{} 12/27", "7 {}", "12 34 {} 567", "2027 {}", "2027 {} 123", "{} 1227", "{}"]
    texts = [(a, card) for card in (plain, fours) for a in around] + [("{}", long), ("{}", "6222-02123456-7890128"), ("{}", "3782 822463 10005")]
    df = spark.createDataFrame([(i, a.format(card)) for i, (a, card) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(df, "made-up key").collect()}
    for i, (a, card) in enumerate(texts):
        found = re.fullmatch(a.replace("{}", "(.+)"), got[i])
        assert found and found[1] != card and luhn(found[1]) and re.sub(r"\d", "0", found[1]) == re.sub(r"\d", "0", card), got[i]
    pair = spark.createDataFrame([(f"{plain} 602-555-9039",), (f"12 34 602-555-9039 {fours}",), (f"{fours} 1984-02-29",)], "text string")
    assert [r.n_replaced for r in pseudonyms.pseudonymise(pair, "made-up key").collect()] == [2, 2, 2]


def test_phone_codes_begin_with_any_digit(spark):
    numbers = ["+1 (017) 555-7713", "+1 (132) 555-1352", "602-155-9039", "012.055.9039"]
    df = spark.createDataFrame([(n,) for n in numbers], "text string")
    got = [r.text for r in pseudonyms.pseudonymise(df, "made-up key").collect()]
    assert all(new != old for new, old in zip(got, numbers, strict=True))
    low = [[code[0] < "2" for code in re.findall(r"\d{3,4}", n)[:2]] for n in got]
    assert low == [[True, False], [True, False], [False, True], [True, True]]
    area = F.lpad((F.col("id") % 1000).cast("string"), 3, "0")
    each = spark.range(1000).select(F.concat(area, F.lit("-555-0100")).alias("text"))
    assert pseudonyms.pseudonymise(each, "made-up key").distinct().count() == 1000


def test_permutation_is_one_to_one(spark):
    cells = F.array(pseudonyms._cell(F.col("id") / 25, 0, 7), pseudonyms._cell(F.col("id") % 25, 0, 25))
    moved = spark.range(175).select(pseudonyms.permute(cells, "made-up key").alias("v"))
    assert moved.distinct().count() == 175


def test_leaks_are_found_and_clean_texts_stay(spark):
    rnd = random.Random(7)
    items = [(i, text_of(rnd, n)) for i, n in enumerate([12, 30, 55, 200])] + [(9, None), (10, "")]
    bench = decontamination.split_items(spark.createDataFrame(items, "item_id long, text string"))
    rows = [(100, text_of(rnd, 300)), (101, None), (102, "")]
    for i in range(4):
        rows.append((i, f"{text_of(rnd, 37 * i)} {items[i][1].upper()} {text_of(rnd, 150)}"))
    question = " ".join(items[2][1].split()[:40])
    rows.append((103, f"{text_of(rnd, 90)} {question}"))  # its answer is missing
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("leak", F.lit(1))
    found = decontamination.find_leaks(docs, bench, keep=["doc_id"]).select("doc_id", "leak.item_id").collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(4)]
    clean = decontamination.drop_leaks(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [100, 101, 102, 103]
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.drop_leaks(docs, bench.limit(0)).count() == len(rows)


def test_one_changed_word_hides_no_leak():
    rnd = random.Random(11)
    for n in range(15, 60):
        item = text_of(rnd, n).split()
        cut = n - max(3, n // 4)
        index = decontamination.ItemIndex([(1, " ".join(item[:cut]), " ".join(item[cut:]))])
        before, after = text_of(rnd, 90), text_of(rnd, 90)
        for at in range(n):
            edited = " ".join([*item[:at], "changed", *item[at + 1 :]])
            assert [leak["item_id"] for leak in index.search(f"{before} {edited} {after}")] == [1], (n, at)
        assert index.search(f"{before} {' '.join(item[:cut])} {after}") == []  # without its answer


def groups_by_force(rows, size, percent):
    """Component of each row by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        runs = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets.append(runs)
    root = list(range(len(rows)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        smallest[find(i)] = min(key, smallest.get(find(i), key))
    return sorted((key, len(sets[i]), smallest[find(i)]) for i, (key, _) in enumerate(rows))


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 60)])
def test_groups_equal_brute_force(spark, size, percent):
    """Copies with few to many edits, common passages, equal texts, ties and very short texts."""
    rnd = random.Random(size)
    base, passage = text_of(rnd, 120).split(), text_of(rnd, 40)
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c d", "a b c d"]
    for _ in range(90):
        words = list(base)
        for at in rnd.sample(range(len(words)), rnd.randrange(7)):
            words[at] = rnd.choice(WORDS)
        texts.append(" ".join(words))
    texts += [f"{text_of(rnd, rnd.randrange(5, 60))} {passage}" for _ in range(60)]
    keys = rnd.sample(range(10_000), len(texts))
    rows = list(zip(keys, texts, strict=True))
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x"))
    got = jaccard.link_similar(df, size=size, percent=percent)
    assert sorted(map(tuple, got.collect())) == groups_by_force(rows, size, percent)


def test_half_alike_texts_meet_once_at_most(spark, monkeypatch):
    """Eight texts share half their words: many common prefix members, yet no more rows than pairs."""
    rnd, rows = random.Random(3), []
    words = [str(i) for i in range(10_000)]
    passage = " ".join(rnd.choices(words, k=100))
    texts = [f"{passage} {' '.join(rnd.choices(words, k=100))}" for _ in range(8)]
    met = jaccard.shared_members
    monkeypatch.setattr(jaccard, "shared_members", lambda *a: rows.append(met(*a)) or rows[-1])
    got = jaccard.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert all(r.component_id == r.doc_id for r in got.collect())
    assert rows[0].count() <= 28


def joined_rows(spark, monkeypatch, texts):
    """Rows that the join of prefixes makes for these texts; the groups must be right."""
    rows, met = [], jaccard.shared_members
    monkeypatch.setattr(jaccard, "shared_members", lambda *a: rows.append(met(*a)) or rows[-1])
    docs = list(enumerate(texts))
    got = jaccard.link_similar(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == groups_by_force(docs, 4, 85)
    return rows[0].count()


def edited(words, changes):
    return " ".join(changes.get(i, word) for i, word in enumerate(words))


def test_far_copies_of_one_text_do_not_meet_pair_by_pair(spark, monkeypatch):
    """Each copy has three edits and shares one of them with one other copy, so none is similar to another."""
    words = [f"w{i}" for i in range(150)]
    texts = [edited(words, {10 + i // 2: f"pair{i // 2}", 60 + i // 2: f"b{i}", 110 + i // 4: f"c{i}"}) for i in range(80)]
    assert joined_rows(spark, monkeypatch, texts) <= 80


def test_copies_are_joined_by_their_common_edits(spark, monkeypatch):
    """Two edits part a copy from most others, but not from one with an edit at the same place."""
    words = [f"w{i}" for i in range(150)]
    once = [edited(words, {i: f"a{i}"}) for i in range(3, 147, 4)]
    twice = [edited(words, {5 + i: f"b{i}", 75 + i: f"c{i}"}) for i in range(64)]
    assert joined_rows(spark, monkeypatch, once + twice) <= 100


def test_sketches_never_differ_more_than_sets(spark):
    """Widths equal, one fold apart (65 members against 60) and further apart (no figure)."""
    rnd = random.Random(1)
    words = [str(i) for i in range(4000)]
    pairs = []
    for n, m in [(60, 60), (65, 60), (60, 65), (1000, 1100), (1, 1), (0, 3), (10, 3000)]:
        texts = [" ".join(words[:n]), " ".join(rnd.sample(words[: m + 5], m))]
        pairs.append([jaccard.shingle_hashes(t, 1) for t in texts])
    rows = [[len(set(a) ^ set(b)), *(jaccard.parity_bits(x).tolist() for x in (a, b))] for a, b in pairs]
    df = spark.createDataFrame(rows, "members int, a array<long>, b array<long>")
    got = df.select("members", jaccard._differing_bits(F.col("a"), F.col("b"))).collect()
    assert [bits is None for _, bits in got] == [False] * 6 + [True]
    assert all(bits <= members and (members - bits) % 2 == 0 for members, bits in got[:-1])


def test_one_of_each_group_stays(spark):
    rnd = random.Random(3)
    a, b = text_of(rnd, 60), text_of(rnd, 60)
    rows = [(4, a), (2, a + " w1"), (7, b), (7, b), (7, a), (8, None), (9, ""), (None, a), (2, a + " w1")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_mark", F.lit(0))
    kept = jaccard.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == sorted([(0, a), (2, a + " w1"), (7, b)])
    assert kept.count() == 5
    assert jaccard.keep_one_of_each(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, components.connect(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200}
    assert components.connect(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pipeline_over_the_small_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert 0 < len(rows) < docs.count()
    assert all(r.n_tokens == len(r.ids) for r in rows)
    assert not any(re.search(r"AKIA[A-Z0-9]{16}", r.text) for r in rows)


def test_all_documents_stay_without_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "some text"), (2, None), (2, "more text")], "doc_id long, text string")
    assert corpus_pipeline.drop_poor_texts(spark, docs, str(tmp_path)).count() == 3


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(30)
    odd = docs.union(docs.limit(3)).union(docs.limit(3).withColumn("text", F.lit(None).cast("string")))
    odd = odd.union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))).withColumn("score", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES:
        for df in (odd, odd.limit(0)):
            got = stage(spark, df, folder)
            assert got.count() <= df.count(), name
            if name != corpus_pipeline.STAGES[-1][0]:
                assert got.columns == df.columns, name


def test_license_names_equal_a_plain_search_of_every_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    expected = {}
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        words = word.findall((row.text or "").translate(lower))
        places = [
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected[row.doc_id] = (len(words), len(starts), min(starts, default=None), max(starts, default=None), labels)
    got = licenses.license_report(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == expected
    assert any(n for _, n, *_ in expected.values())
