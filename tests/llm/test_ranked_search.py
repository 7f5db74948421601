"""Ranked search against a plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

from pricebook.llm import ranked_search as module
from pricebook.llm import textarrays
from pricebook.llm.ranked_search import ranked_search

DOCS = "doc_id bigint, text string, score string, item bigint"
ITEMS = "item_id bigint, text string, doc_id int"


def terms(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_ranking(docs, items, top=20):
    counts = [(d, Counter(terms(t))) for d, t, *_ in docs if terms(t)]
    total, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text, *_ in items:
        scores = []
        for doc, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * total // words
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def made_up(rng):
    words = [f"w{i}" for i in range(80)] + ["É", "Straße", "A1"]
    docs = [(7 * i + 3, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 90])))) for i in range(120)]
    docs += [(1000 + i, docs[3][1].upper() + "!") for i in range(60)]  # more copies than places in a result
    docs += [(2000, None), (2001, ""), (2002, " ,. "), (None, docs[5][1]), (2003, "unasked only"), (2004, docs[5][1] + " \n")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(15)] + [(50, None), (51, "-"), (52, "nowhere"), (53, docs[3][1])]
    return [(*d, "clash", 1) for d in docs], [(*i, 1) for i in items]


def test_ranking_matches_plain_scoring(spark, monkeypatch):
    docs, items = made_up(random.Random(4))
    want = plain_ranking(docs, items)
    frames = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    assert sorted(map(tuple, ranked_search(*frames).collect())) == want
    monkeypatch.setattr(module, "BLOCK_BYTES", 200)
    monkeypatch.setattr(module, "CELLS", 100)
    monkeypatch.setattr(module, "PENDING", 10)
    assert sorted(map(tuple, ranked_search(*frames).collect())) == want


def test_long_text_counts_as_one_document(spark, monkeypatch):
    monkeypatch.setattr(textarrays, "SLICE_BYTES", 64)
    docs, items = made_up(random.Random(5))
    docs.append((1, "w1 w2 w3 " * 500, "clash", 1))
    got = ranked_search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items)


def test_empty_tables(spark):
    docs, items = made_up(random.Random(6))
    assert ranked_search(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).count() == 0
    assert ranked_search(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)).count() == 0
