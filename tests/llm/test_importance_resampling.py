"""Importance resampling prefers texts like the target and draws exactly as many as asked."""

import random

from pricebook.llm import importance_resampling
from pricebook.llm.importance_resampling import highest, resample

SCHEMA = "doc_id bigint, text string, key string, n int"


def test_prefers_target_like_texts(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choices(["the", "cat", "sat", "on", "a", "mat"], k=80)) + "."
    junk = lambda: rng.choice([" ".join(rng.choices(["THE!!", "CAT###", "|"], k=80)), "the " * 80])
    rows = [(i, good() if i % 2 else junk(), "x", 1) for i in range(400)] + [(900, None, "", 0), (901, "", "", 0), (None, good(), "", 0)]
    target = spark.createDataFrame([(good(),) for _ in range(50)], "text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [r.doc_id for r in resample(docs, target, 200).collect()]
    assert len(got) == 200 and sum(i is None or i % 2 == 1 for i in got) >= 195
    assert resample(docs, target, 5000).count() == len(rows)
    assert resample(docs.limit(0), target, 10).count() == 0


def test_highest_narrows_to_the_exact_cut(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "SORTED_ROWS", 3)
    rng = random.Random(4)
    keys = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 40 + [1e6, -1e6]
    rows = spark.createDataFrame(list(enumerate(keys)), "doc_id bigint, key double")
    for k in (0, 1, 700, 1500, 3041, 3042):
        got = [r.key for r in highest(rows, "key", k).collect()]
        assert sorted(got, reverse=True) == sorted(keys, reverse=True)[:k]
