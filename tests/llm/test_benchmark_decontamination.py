"""Benchmark matches against a brute-force search for every window."""

import random
import re

from pricebook.llm import benchmark_decontamination as bd

DOCS = "doc_id bigint, text string, matches string, item_id int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(doc, items, window=10):
    d, hit, found = words(doc), set(), set()
    for item, text in items:
        t = words(text)
        n = min(window, len(t))
        for k in range(len(t) - n + 1 if t else 0):
            for p in range(len(d) - n + 1):
                if d[p : p + n] == t[k : k + n]:
                    hit |= set(range(p, p + n))
                    found.add(item)
    return len(d), len(hit), found - {None}


def made_up():
    rng = random.Random(1)
    make = lambda n, k=400: " ".join(rng.choice([f"w{i}", f"É{i}"]) for i in rng.choices(range(k), k=n))
    items = [(i, make(rng.randint(8, 60))) for i in range(30)]
    items += [(30, items[0][1]), (31, "Two words"), (32, None), (33, "..."), (None, make(20)), (35, "a a a a a a a a a a a a"), (0, make(15))]
    docs = [None, "", "two  WORDS! two", "a " * 40, make(30)]
    for i, text in items:
        t = (text or "").split()
        docs += [make(20) + " " + " ".join(t[2:]).upper().replace("É", "É") + ", " + make(5), " ".join(t[-9:]), make(3) + " " + " ".join(t[:12]) + " " + " ".join(t)]
    return list(enumerate(docs)), items


def check(spark, docs, items):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS)
    got = bd.benchmark_matches(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert len(got) == len(docs)
    texts, tests = dict(docs), {}
    for i, t in items:
        tests.setdefault(i, []).append(words(t))
    for r in got:
        named = {m.item_id for m in r.matches} - {None}
        assert (r.n_words, r.n_hit, named) == brute(texts[r.doc_id], items), r.doc_id
        for m in r.matches:
            part = words(texts[r.doc_id])[m.start : m.start + m.length]
            assert any(t[m.item_start : m.item_start + m.length] == part for t in tests[m.item_id])


def test_matches_brute_force(spark):
    check(spark, *made_up())


def test_benchmark_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(bd, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(bd, "ARRAY_WORDS", 500)
    check(spark, *made_up())


def test_removal_keeps_clean_documents(spark):
    docs, items = made_up()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS)
    left = bd.without_benchmark(frame, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {r.doc_id for r in left.collect()} == {i for i, t in docs if not brute(t, items)[1]}
    assert left.columns == frame.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert bd.benchmark_matches(none, items).count() == 0
    one = spark.createDataFrame([(1, "one two", "x", 1)], DOCS)
    assert [tuple(r)[:3] for r in bd.benchmark_matches(one, items).collect()] == [(1, 2, 0)]
