"""Nearest vectors against a full comparison."""

import math
import random

from pyspark.sql import functions as F

from pricebook.llm import topk_search
from pricebook.llm.topk_search import exact_neighbours, quantised

SCHEMA = "vec_id bigint, embedding array<double>, id string, vector int"


def expected(rows, every, k=5):
    usable = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in usable:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


def run(spark, rows, every=7):
    table = spark.createDataFrame(rows, SCHEMA)
    vectors = table.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return exact_neighbours(vectors, F.col("id") % every == 0)


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK", 40)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in centres[i % 5]], "x", 1) for i in range(200)]
    rows += [(300 + i, rows[14][1], "x", 1) for i in range(30)]  # one common vector
    rows += [(400, None, "x", 1), (401, [1.0, None], "x", 1), (402, [float("nan")] * 24, "x", 1), (403, [float("inf")] * 24, "x", 1)]
    rows += [(None, rows[0][1], "x", 1), (406, [1.0, 2.0], "x", 1), (407, [3.0, -1.0], "x", 1), (413, [], "x", 1), (414, [1e9] * 24, "x", 1)]
    got = [tuple(r) for r in run(spark, rows).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 7)


def test_empty_table(spark):
    assert run(spark, []).count() == 0
